"""Token operators against the libraries whose vocabularies they read."""

from collections import Counter

import numpy as np
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from txscreen.llm import packing, piece_model, token_files
from txscreen.llm.bytepairs import SPLIT, json_vocabulary

TEXTS = [None, "", " ", "  a  b \n", "It's the end.\n\nNew  line", "ñandú 漢字 🙂 x́", "word " * 3000, "y" * 5000, "<|endoftext|>", "It's", "It's"]
ODD_TEXT = st.text(alphabet=" \n\t'abstrevml09.,é　\x85\x1c漢🙂́", max_size=60)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def reference(tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(text=ODD_TEXT)
def test_word_ids_equal_the_library(text, tokenizers, reference):
    words = json_vocabulary(f"{tokenizers}/byte_bpe_50k.json")
    assert np.frombuffer(words.of_text(text), "<u4").tolist() == reference(text)


def test_piece_model_equals_the_library_and_decodes(docs, tokenizers):
    ranks = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    known = {token: rank for rank, token in enumerate(piece_model.read_ranks(ranks))}
    library = tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=known, special_tokens={})
    decoded = piece_model.decode_texts(piece_model.encode_texts(docs, ranks), ranks).collect()
    for row in decoded:
        text = TEXTS[row.doc_id] or ""
        assert list(row.ids) == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert len(decoded) == len(TEXTS)


def test_token_files_round_trip(spark, docs, tokenizers, reference, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, folder, f"{tokenizers}/byte_bpe_50k.json")
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, [*reference(text), 0])
        start += len(ids)
    for file in spark.read.parquet(f"{folder}/index").collect():
        path = tmp_path / "tokens" / file.file
        with path.open("rb") as source:
            found = token_files.TokenFile(source)
            last = len(found.keys) - 1
            assert token_files.read_documents(folder, file.file, {int(found.keys[last])})[int(found.keys[last])].tolist() == np.frombuffer(found.ids(last), "<u4").tolist()
        with path.open("rb") as source:  # any reader can unpack the whole file
            whole = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read()
        assert len(whole) == 4 * file.tokens


def test_damage_is_found(tokenizers, tmp_path):
    path = tmp_path / "one.zst"
    with path.open("wb") as target:
        token_files._write_file(target, iter([(1, b"abcd" * 50), (2, b"efgh")]))
    data = bytearray(path.read_bytes())
    data[-12 * 3 - 9 + 8] ^= 1  # the first frame's checksum
    path.write_bytes(data)
    with path.open("rb") as source:
        file = token_files.TokenFile(source)
        assert file.ids(1) == b"efgh"
        with pytest.raises(ValueError, match="damaged"):
            file.ids(0)


def test_packing_places_every_id_once(docs, tokenizers, reference):
    pieces = packing.cut_texts(docs, f"{tokenizers}/byte_bpe_50k.json", room=64).drop("offset")
    placed = packing.pack(pieces, room=64).collect()
    by_doc, by_sequence = {}, {}
    for p in placed:
        by_doc.setdefault(p.doc_id, []).append((p.start, p.ids))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc, parts in by_doc.items():
        assert np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4").tolist() == [*reference(TEXTS[doc]), 0]
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_doc) == len(TEXTS)


@settings(max_examples=30, deadline=None)
@given(demand=st.dictionaries(st.integers(1, 40), st.integers(1, 500), max_size=12))
def test_patterns_hold_every_piece(demand):
    patterns = packing.choose_patterns(demand, 40)
    held = Counter()
    for pattern, times in patterns:
        assert sum(pattern) <= 40
        for length in pattern:
            held[length] += times
    assert held == Counter(demand)
    least = sum(n * c for n, c in demand.items()) / 40
    large = sum(c for n, c in demand.items() if 2 * n > 40)
    assert sum(t for _, t in patterns) <= 1.5 * max(least, large) + 15


def test_empty_table(spark, tokenizers, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    folder = f"file://{tmp_path}/none"
    token_files.write_token_files(none, folder, f"{tokenizers}/byte_bpe_50k.json")
    assert token_files.read_token_files(spark, folder).count() == 0
    assert packing.pack(packing.cut_texts(none, f"{tokenizers}/byte_bpe_50k.json")).count() == 0
