"""Token files: what is read back equals the tokenizer's ids, laid end to end.

The texts are made up for these tests.
"""

import os
import random

import numpy as np
import pytest

from wxatlas.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from wxatlas.session import work_dir

WORDS = ["The", "cat's", "É", "é", "́", "\t", "\v", "\x85", " ", "Σ", "日本", "<|endoftext|>", "007", "0", "a0b", "!?", ""]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_round_trip(plane_bits):
    for ids in ([], [0] * 9, [0, 1, 2**32 - 1], list(range(0, 60_000, 7))):
        ids = np.array(ids, np.uint32)
        assert (from_planes(to_planes(ids, plane_bits), len(ids), plane_bits) == ids).all()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_come_back_whole_and_in_order(spark, plane_bits):
    from tokenizers import Tokenizer

    rng = random.Random(plane_bits)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [(k, " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 5, 200])))) for k in rng.sample(range(-500, 500), 80)]
    texts += [(None, "no key"), (7000, None), (7001, "same"), (7001, "same")]
    table = spark.createDataFrame([(k, t, 0, 0) for k, t in texts], "doc_id long, text string, start long, part long").repartition(5)
    folder = work_dir(spark, "token-test")
    write_token_files(table, path, folder, block_ids=64, plane_bits=plane_bits)
    expected, everything = [], []
    for key, text in sorted(texts, key=lambda d: (d[0] is not None, d[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((key, len(everything), len(ids), ids))
        everything += ids
    read = lambda *span: sorted(((r["key"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist())
                                 for r in read_token_files(spark, folder, *span).collect()), key=lambda r: r[1])
    assert read() == expected
    # a span gives every document that lies in it, and reads few blocks for that
    first, last = expected[20][1], expected[24][1]
    part = read(first, last)
    assert all(r in part for r in expected[20:24]) and len(part) < len(expected)


def test_an_empty_table(spark):
    folder = work_dir(spark, "token-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    assert read_token_files(spark, folder).count() == 0


def test_a_tokenizer_that_keeps_white_space_is_refused(spark):
    with pytest.raises(ValueError):
        write_token_files(spark.createDataFrame([], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "unused")
