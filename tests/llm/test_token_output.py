"""Token blocks against direct encoding, and Elias-Fano round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantfold.llm import elias_fano
from tenantfold.llm.token_output import TOKENIZER, Encoder, read_tokens, write_tokens
from tenantfold.runtime import run_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@given(st.lists(st.integers(0, 5000), max_size=600))
def test_offsets_round_trip(steps):
    values = np.cumsum(steps, dtype=np.int64)
    offsets = elias_fano.Offsets(elias_fano.encode(values))
    assert offsets.all().tolist() == values.tolist()
    for i in range(0, len(values), 37):
        assert offsets.select(i) == values[i]


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as file:
        return Encoder(file.read())


def direct(encoder, texts):
    return [x.ids for x in encoder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def split(ids, ends):
    return [ids[a:b].tolist() for a, b in zip([0, *ends], ends)]


PIECES = st.sampled_from(
    [" ", "  ", "\n", "\n\n", "\t", "a", "The", "don't", "'s", "'", ".", "...", ", ", "|", "42", "né", "é.", " ", "　", "…", "漢字", "\U0001f600", "\x1c", "\x7f", "\r\n", "!?"]
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=6))
def test_pieces_give_the_ids_of_whole_texts(encoder, texts):
    ids, ends = encoder.encode(pa.array(texts), 0)
    assert split(ids, ends) == [[*x, 0] for x in direct(encoder, texts)]


def test_words_whose_polynomials_agree(encoder):
    one, other = "a", "b"
    for _ in range(11):  # swapping halves like this makes polynomial hashes modulo 2**64 equal
        one, other = one + other, other + one
    texts = [one, other, f"x {other[:1024]}", f"x {one[:1024]}"]
    ids, ends = encoder.encode(pa.array(texts), 0)
    assert split(ids, ends) == [[*x, 0] for x in direct(encoder, texts)]


def test_special_token_in_a_text(encoder):
    texts = ["a  <|endoftext|> b", None, " <|endoftext|>"]
    ids, ends = encoder.encode(pa.array(texts), 0)
    assert split(ids, ends) == [[*x, 0] for x in direct(encoder, texts)]


def test_blocks_read_back(spark, encoder):
    texts = {3: "Some words here.", -4: None, 9: "", 7: "word " * 3000, 8: "x\ny"}
    folder = run_folder(spark, "tokens-test")
    rows = [(text, k, "extra") for k, text in texts.items()]
    write_tokens(spark.createDataFrame(rows, "text string, doc_id long, ids string").repartition(3), folder, PATH)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_tokens(spark, folder).collect()}
    want, start = {}, 0
    for key in sorted(texts):
        ids = np.array([*direct(encoder, [texts[key]])[0], 0], "<u4")
        want[key] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want


def test_empty_table(spark):
    folder = run_folder(spark, "tokens-test")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, PATH)
    assert read_tokens(spark, folder).count() == 0
