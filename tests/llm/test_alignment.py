"""Token alignment against walking both token lists side by side."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from contrail.llm import alignment

#: Made up: control strings, bytes and characters that tokenizers treat in special ways.
TEXTS = ["", None, "a", " two  spaces\n\n\ttab ", "<s> <|endoftext|> </s><0x41>", "under▁score", "naïve café 🙂🙂 漢字かな", "\x00\x01 é é",
         "the cat and the dog and the cat " * 300, "the cat", "x" * 3000, " " * 3000, "1234567 8.9", "ﬁ ² ½ Ａ",
         " \n" * 100_000 + "a" + " " * 5000, "a" + "\t" * 2000 + " b\x1c" + "\x1c" * 2000 + "c"]


def walked(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_VOCABULARY))
    letters = alignment.byte_letters()
    rows, total = [], Counter()
    for text in texts:
        of_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        if not text or any(b"".join(token for _, token in side) != b" " + text.encode() for side in (of_a, of_b)):
            rows.append((0, 0, 0, "", []))
            continue
        owners = [[i for i, (_, token) in enumerate(side) for _ in token] for side in (of_a, of_b)]
        links = [(of_a[i][0], of_b[j][0]) for i, j in dict.fromkeys(zip(*owners))]
        ends = [{k + 1 for k in range(len(o)) if k + 1 == len(o) or o[k] != o[k + 1]} for o in owners]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(side[i][0]) for i in dict.fromkeys(o[start:end])) for side, o in zip((of_a, of_b), owners)))
            start = end
        rows.append((len(of_a), len(of_b), len(groups), ";".join(groups), links))
        total.update(links)
    best = {}
    for (_, i), n in total.items():
        best[i] = max(best.get(i, 0), n)
    return [(*row[:4], len(row[4]), sum(total[p] == best[p[1]] for p in row[4]), sum(total[p] for p in row[4])) for row in rows]


@pytest.mark.parametrize("frequent", [500_000, 3])
def test_like_walking_both_lists(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "id long, text string, pairs int")  # a clashing column
    found = alignment.with_link_totals(alignment.aligned(docs, alignment.read_vocabularies())).orderBy("id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in found] == walked(TEXTS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert alignment.with_link_totals(alignment.aligned(docs, alignment.read_vocabularies())).count() == 0
