import random
import sys

import numpy as np
import tiktoken

from tillfold.llm.bpe import SPLIT_PATTERN, TokenTable, decode_texts, encode_texts, read_ranks


def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: r for r, t in enumerate(read_ranks())}, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(2)
    pool = [*"abcé  \n\t'sß中😀1٣\x1c\x85  ​", "the ", " and", "ing", "'ll", "<|endoftext|>", "***"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(80))) for _ in range(400)]
    texts += ["", "a" * 30_000, " " * 5000, "Zyzzogeton" * 300, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = library()
    encoded = encode_texts(rows, decode=True)
    got = {r.doc_id: r for r in decode_texts(encoded).collect()}
    assert {r.doc_id: r.decoded for r in encoded.collect()} == {i: r.text for i, r in got.items()}
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == own.encode_ordinary(text or ""), repr(text)
        assert bytes(got[i].text).decode() == (text or "")


def test_every_character_splits_as_in_the_library():
    import regex

    own, table = library(), TokenTable(read_ranks())
    codes = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and not 0x30000 <= c]
    for first in range(0, len(codes), 4096):
        text = "".join(f"a{chr(c)}1{chr(c)} " for c in codes[first : first + 4096])
        ids = []
        for piece in regex.findall(SPLIT_PATTERN, text):
            rank = table.rank(piece.encode())
            ids += [rank] if rank >= 0 else table.merged(piece.encode())
        assert ids == own.encode_ordinary(text), hex(codes[first])


def test_the_token_table_is_minimal_and_perfect():
    tokens = read_ranks()
    table = TokenTable(tokens)
    assert [table.rank(t) for t in tokens] == list(range(len(tokens)))
    assert sorted(table.rank_at) == list(range(len(tokens)))
    assert table.rank(b"no such token") == -1
