import os
from collections import defaultdict
from itertools import product

import numpy as np
import tokenizers

from rivulet.llm.packing import hilbert, pack, read_definition


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(product(range(8), repeat=3)))
    keys = hilbert(points, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_every_token_lies_in_one_gapless_sequence(spark):
    texts = [f"Made-up text {k} it's ÉTÉ İ Σας <|endoftext|> 漢字 " * (k % 50) for k in range(300)]
    texts += [None, "", " \n", "word " * 30_000, "a\x1fb c", texts[7]]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = pack(docs, read_definition()).collect()

    direct = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    direct.encode_special_tokens = True
    expected = [direct.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(expected[r.doc_id]) and r.length * 4 == len(r.ids)
    assert {k: [i for _, ids in sorted(p) for i in ids] for k, p in pieces.items()} == dict(enumerate(expected))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= 4096


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), read_definition()).count() == 0
