"""Token alignment against a plain comparison of all token pairs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from airmart.llm import alignment, bpe

TEXTS = [
    "The quick  brown fox jumps\nover 12 lazy dogs.", None, "", " ", "   indented\t text ", "Größe çñ 漢字 🙂 \x07",
    "<|endoftext|> and </s> are text", "a▁b", "internationalisation unbelievable", "x", "The quick  brown fox jumps\nover 12 lazy dogs.",
]


def _spans(tokens):
    out, at = [], 0
    for t in tokens:
        out.append((at, at + len(t)))
        at += len(t)
    return out


def _brute(texts):
    """Token ids, links and groups of each text, from the tokenizers' own files."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    encoder = bpe.encoding(bpe.vocabulary())
    found = []
    for text in texts:
        ids_a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = second.encode(text) if text else []
        bytes_a = [encoder.decode_single_token_bytes(i) for i in ids_a]
        names = [second.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids_b, names)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            ids_a = ids_b = bytes_a = bytes_b = []
        a, b = _spans(bytes_a), _spans(bytes_b)
        links = [(ids_a[i], ids_b[j]) for i, x in enumerate(a) for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]]
        cuts, start, groups = sorted({e for _, e in a} & {e for _, e in b}), 0, []
        for cut in cuts:
            own = [",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= cut) for ids, spans in ((ids_a, a), (ids_b, b))]
            groups.append("|".join(own))
            start = cut
        found.append((len(a), len(b), groups, links))
    return found


@pytest.mark.parametrize("most_pairs", [1000, 0])
def test_against_all_pairs(spark, most_pairs):
    found = _brute(TEXTS)
    counts = Counter(link for *_, links in found for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = [
        (i, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, (n_a, n_b, groups, links) in enumerate(found)
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, pairs string").repartition(3)
    got = alignment.align_documents(docs, bpe.vocabulary(), alignment.piece_model(), most_pairs).collect()
    assert sorted(map(tuple, got)) == expected
    assert expected[7][1] == 0 and expected[6][1] > 0


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, bpe.vocabulary(), alignment.piece_model()).collect() == []
