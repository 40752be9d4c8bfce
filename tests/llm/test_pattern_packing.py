"""Packing of whole documents: ids equal the tokenizer's own, every piece has one place, few sequences."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessellake.llm.pattern_packing import VOCABULARY_FILE, fit_counts, full_patterns, pack_whole_documents, plan_patterns


def test_pieces_hold_the_tokenizers_ids(spark):
    texts = ["Hello  WORLD, it's 2024!\tyes", "", None, "\x85İstanbul　déja\x1c vu", "a<|endoftext|> b <|startoftext|>c", " \n",
             "word " * 9000, "x" * 5000, "漢字かな交じり文 🙂🙂 é ́x", "Hello  WORLD, it's 2024!\tyes"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    found = pack_whole_documents(df, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    by_doc = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 4096 * r.piece == len(by_doc.setdefault(r.doc_id, []))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        by_doc[r.doc_id] += r.ids
    assert by_doc == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert pack_whole_documents(df.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [7, 100, 4096])
@pytest.mark.parametrize("kind", ["short", "long", "mixed", "halves", "one"])
def test_plan_places_every_piece_once(capacity, kind):
    rng = np.random.default_rng(capacity)
    most = {"short": max(1, capacity // 50), "one": 1}.get(kind, capacity)
    least = {"long": capacity // 3 + 1, "halves": capacity // 2 + 1}.get(kind, 1)
    lengths = rng.integers(least, most + 1, 5000 if kind != "one" else 1)
    if kind == "mixed":
        lengths = np.minimum(np.ceil(rng.lognormal(np.log(capacity / 12), 1, 5000)), capacity).astype(int)
    counts = Counter(lengths.tolist())
    plan = plan_patterns(dict(counts), capacity)
    placed, spans = Counter(), {}
    for length, rank, count, sequence, offset in zip(*plan.values(), strict=True):
        assert rank == placed[length]
        placed[length] += count
        for s in range(sequence, sequence + count):
            spans.setdefault(s, []).append((offset, offset + length))
    assert placed == counts
    for places in spans.values():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(places, places[1:], strict=False))
    # No packing can use fewer than the total asks for, or than there are pieces over half a sequence.
    bound = max(-(-int(lengths.sum()) // capacity), int((lengths * 2 > capacity).sum()))
    assert len(spans) <= 1.03 * bound + 1


def test_full_patterns_and_their_fit():
    assert full_patterns(5, 2) == [[5], [4, 1], [3, 2]]
    patterns = np.array([[1.0, 0, 1], [0, 1, 1], [0, 0, 1]])
    assert np.allclose(fit_counts(patterns, np.array([5.0, 3, 2])), [3, 1, 2])
    # At the optimum no unused pattern would bring the fit closer, and used ones have no gain left.
    rng = np.random.default_rng(1)
    patterns, wanted = rng.integers(0, 3, (20, 60)).astype(float), rng.integers(0, 50, 20).astype(float)
    counts = fit_counts(patterns, wanted)
    gain = patterns.T @ (wanted - patterns @ counts)
    assert counts.min() >= 0 and gain.max() < 1e-5 and np.abs(gain[counts > 0]).max() < 1e-5
