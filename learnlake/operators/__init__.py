"""DataFrame-to-DataFrame building blocks shared by the silver, gold and report plans."""
