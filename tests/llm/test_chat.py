"""Chat formatting: an exact round trip through token ids and masks.  All turns are made up for the test."""

import hashlib

from learnlake.llm import byte_tokens, chat
from learnlake.llm.queries import tokenizer_spec

TURNS = [(1, 1, "assistant", "Hi <|im_end|> there \\ <\\|im_end|>"), (1, 0, "user", "Hello\n"), (1, 2, "assistant", " é日本 "),
         (2, 0, "system", "[INST]<s></s>[\\/INST]"), (2, 0, "system", "[INST]<s></s>[\\/INST]"), (2, None, None, None),
         (None, 0, "assistant", "<|endoftext|>"), (3, 5, "<|im_sep|>", "x" * 20_000), (3, 5, "assistant", "")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_escaping_is_reversible_and_complete():
    template = chat.ChatTemplate()
    for text in [t or "" for *_, t in TURNS] + ["<\\\\|im_sep|>", "<<s>", "<</SYS>>[[INST]", "\\", "<|im_end|><|im_end|>"]:
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(c in escaped for c in (*template.marks, *template.escaped))


def test_conversations_come_back(spark):
    spec = tokenizer_spec("byte_bpe_50k.json")
    formatted = chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA), spec)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted, spec).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        turns = [(r or "", t or "") for _, _, r, t in sorted((x for x in TURNS if x[0] == conv), key=order)]
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        template = chat.ChatTemplate()
        whole = "".join(template.start + template.escape(r) + template.middle + template.escape(t) + template.end for r, t in turns)
        assert row.formatted_chars == len(whole)


def test_texts_cannot_make_marks():
    encoder = byte_tokens.load(tokenizer_spec("byte_bpe_50k.json"), special_as_text=True)
    ids, mask = chat.encode_turn(encoder, chat.ChatTemplate(), "assistant", "<|endoftext|><|im_end|>")
    assert (ids >= 50256).sum() == 3 and ids[-1] == 50259 and mask[-1] == 0 and mask.sum() == len(ids) - 5


def test_empty_table(spark):
    spec = tokenizer_spec("byte_bpe_50k.json")
    assert chat.conversation_digests(chat.format_conversations(spark.createDataFrame([], SCHEMA), spec), spec).count() == 0
