"""Token alignment against a direct reading of both libraries' tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np

from ledgerline.llm.alignment import align_tokens, group_tokens


def _byte_of():
    """The public byte-level alphabet: printable bytes stand for themselves, the
    others for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _brute_force(texts):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = _byte_of()

    def tokens(text):
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        pieces = [second.id_to_piece(i) for i in b]
        return ([(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)],
                [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                 for i, p in zip(b, pieces)])

    def groups(a, b):
        ends_a, ends_b = np.cumsum([len(t) for _, t in a]), np.cumsum([len(t) for _, t in b])
        out, i, j = [], 0, 0
        for cut in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            k, m = ends_a.tolist().index(cut) + 1, ends_b.tolist().index(cut) + 1
            out.append(([t for t, _ in a[i:k]], [t for t, _ in b[j:m]]))
            i, j = k, m
        return out

    found = []
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        sound = b"".join(t for _, t in a) == whole == b"".join(t for _, t in b)
        found.append(groups(a, b) if sound else [])
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in found]
    held = Counter(pair for doc in links for pair in doc)
    highest = {}
    for (x, _), n in held.items():
        highest[x] = max(n, highest.get(x, 0))
    for g, doc in zip(found, links):
        said = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(doc.values()),
               sum(n for (x, y), n in doc.items() if held[x, y] == highest[x]),
               sum(n * held[pair] for pair, n in doc.items()),
               hashlib.sha256(said.encode()).hexdigest() if g else "")


def test_alignment_equals_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "  ", "a", " two  spaces ", "tail  ", "line\nbreak \n x", "it's 12,000 naïve cafés",
             "<|endoftext|> and </s> <0x0A>", "has ▁ a mark", "日本語 текст 😀👍🏽", "=" * 700, "x\x1cy \x1c z\x00",
             "word " * 3000, "word " * 3000] + [
        "".join(rng.choice(["the", "ing", " ", " ", "é", "ation", "\n", "日", "😀", "9", ".", "'s", " ", "\t"])
                for _ in range(rng.randrange(80))) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2 if i > 20 else i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, pairs string").repartition(5)
    found = sorted(tuple(r) for r in align_tokens(docs).collect())
    ids = [i // 2 if i > 20 else i for i in range(len(texts))]
    assert found == sorted((i, *row) for i, row in zip(ids, _brute_force(texts)))


def test_groups_end_where_both_sides_end():
    a, b = group_tokens(np.array([2, 4, 5, 9, 11]), np.array([1, 3, 5, 6, 7, 11]))
    assert a.tolist() == [0, 0, 0, 1, 1]
    assert b.tolist() == [0, 0, 0, 1, 1, 1]


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs).count() == 0
