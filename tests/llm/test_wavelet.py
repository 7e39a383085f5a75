"""Wavelet matrices answer like the plain sequence, and token shards round-trip."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from credspark.llm.wavelet import (WaveletMatrix, read_shard, read_tokens, token_folder,
                                   write_shard, write_tokens)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [[], [7], [7, 7, 7], list(range(600)),
                                 (np.random.default_rng(1).zipf(1.3, 3000) % 900).tolist()])
def test_access_count_and_find_match_the_plain_sequence(ids):
    plain = np.array(ids, dtype="<u4")
    out = io.BytesIO()
    write_shard(out, pa.array([1]), np.array([len(ids)]), plain)
    _, matrix = read_shard(out.getvalue())
    assert matrix.ids().tolist() == ids
    for at in range(0, len(ids), 13):
        before = ids[:at].count(ids[at])
        assert matrix.access(at) == ids[at]
        assert matrix.count(ids[at], at) == before
        assert matrix.find(ids[at], before) == at
    assert matrix.count(50_000) == 0 and matrix.find(50_000, 0) is None
    with pytest.raises(IndexError):
        matrix.access(len(ids))


def test_documents_come_back_in_order_with_their_ids(spark):
    texts = {3: "It's a test, isn't it?", 1: None, 2: "", 9: "word " * 5000, 5: "B. b, é—. 12.5"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()],
                                 "doc_id long, text string, start string")
    folder = token_folder(spark)
    shards = write_tokens(docs, folder, PATH, 2, shard_tokens=20)
    assert shards.count() > 1
    plain, start = Tokenizer.from_file(PATH), 0
    rows = sorted(read_tokens(shards, folder, keep_ids=True).collect())
    assert [r["doc_id"] for r in rows] == sorted(texts)
    for row in rows:
        ids = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_no_documents_give_no_shards(spark):
    folder = token_folder(spark)
    shards = write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, PATH, 2)
    assert read_tokens(shards, folder).count() == 0
