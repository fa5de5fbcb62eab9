"""Token files: random access, and equality with encoding each text as a whole."""

import os
import random
from pathlib import Path
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tests.llm.texts import ODD
from tidemark.llm.token_files import Segment, pack, token_file_documents, write_token_files


def test_any_token_is_read_by_its_place():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, np.uint32), rng.integers(0, 49408, 3000), rng.integers(0, 200, 513), 2 ** rng.integers(0, 32, 2000)):
        segment = Segment(pack(ids))
        assert (segment.tokens() == ids).all() and len(segment) == len(ids)
        assert [segment[i] for i in range(len(ids))] == ids.tolist()


def test_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    text = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    rng = random.Random(1)
    texts = [*ODD, "It's <|endoftext|> A1b2 ... C3 x y", "é ́e ΟΔΟΣ ΟΔΟΣ", "don't I'LL x" * 20]
    texts += [" ".join(rng.choice(["The", "cat's", "naïve,", "12345", "x" * 40, "-", "漢字"]) for _ in range(rng.randrange(300))) for _ in range(200)]
    rows = [(i * 7 - 50, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    write_token_files(docs, f"{scratch_dir}/tokens", text, 1)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_file_documents(spark, f"{scratch_dir}/tokens").collect()}
    tokenizer = Tokenizer.from_str(text)
    start = 0
    for doc, value, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(value or "", add_special_tokens=False).ids, 1]
        assert found[doc] == (start, len(ids), crc32(np.array(ids, "<u4").tobytes())), value
        start += len(ids)
    write_token_files(docs.limit(0), f"{scratch_dir}/none", text, 1)
    assert token_file_documents(spark, f"{scratch_dir}/none").collect() == []
