import sys

from learnlake.cli import main

sys.exit(main())
