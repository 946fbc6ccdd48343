"""Token alignment against a brute-force version that compares all pairs of tokens of a text."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cairn.llm import token_alignment
from cairn.llm.token_alignment import ID_BITS, close, document_alignments, fragment, join_fragments, whole_groups


def spelled(folder, text):
    """Tokens of both sides as (id, first byte, end), from the public libraries directly; none if they spell otherwise."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in printable]
    byte_of = {chr(i): i for i in printable} | {chr(256 + n): i for n, i in enumerate(others)}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return [], []
    out = []
    for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
        ends = np.cumsum([len(p) for p in parts])
        out.append([(i, int(e) - len(p), int(e)) for i, p, e in zip(ids, parts, ends)])
    return out


def brute_force(folder, texts):
    links, rows = {}, {}
    for key, text in texts.items():
        a, b = spelled(folder, text or "")
        links[key] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = [0, *sorted({x[2] for x in a} & {y[2] for y in b})]
        groups = ["|".join(",".join(str(t[0]) for t in side if lo < t[2] <= hi) for side in (a, b)) for lo, hi in zip(cuts, cuts[1:])]
        rows[key] = (len(a), len(b), len(groups), len(links[key]), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    total = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return {k: (*rows[k][:4], sum(total[p] == most[p[1]] for p in links[k]), sum(total[p] for p in links[k]), rows[k][4]) for k in texts}


def odd_texts():
    """Made-up texts with runs of white space, rare characters, special strings and no spaces at all."""
    rng = random.Random(11)
    parts = ["the", "naïve", "  ", "\n", "\n \n", "\t", "東京都", "привет", "🙂", "1234567", "<|endoftext|>", "</s>", "don't", "x" * 60, "　", "é", ",", "a b"]
    texts = {i: "".join(rng.choice(parts) + rng.choice(["", " ", " ", ". "]) for _ in range(rng.randrange(60))) for i in range(60)}
    return texts | {100: None, 101: "", 102: " ", 103: "a", 104: "with ▁ mark", 105: "the same text", 106: "the same text", 107: "trailing "}


def result(spark, tmp_path, texts, folder):
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, pairs string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return {r[0]: tuple(r[1:]) for r in document_alignments(spark, str(tmp_path), folder).collect()}


def test_alignment_equals_brute_force(spark, tmp_path, tokenizer_dir):
    texts = odd_texts()
    expected = brute_force(tokenizer_dir, texts)
    assert result(spark, tmp_path, texts, tokenizer_dir) == expected
    assert expected[104] == (0, 0, 0, 0, 0, 0, "") and expected[100][0] == 0


def test_texts_cut_into_ranges_give_the_same(spark, tmp_path, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", 16)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    texts = odd_texts()
    assert result(spark, tmp_path, texts, tokenizer_dir) == brute_force(tokenizer_dir, texts)


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(3)
    for _ in range(200):
        end = int(rng.integers(5, 60))
        a, b = (np.append(np.flatnonzero(rng.random(end - 1) < 0.4) + 1, end) for _ in "ab")
        a, b = (ends << ID_BITS | rng.integers(0, 99, len(ends)) for ends in (a, b))
        cuts = [0, *sorted(rng.integers(0, end, 4)), end]
        parts = [fragment(*(t[(t >> ID_BITS > lo) & (t >> ID_BITS <= hi)] for t in (a, b))) for lo, hi in zip(cuts, cuts[1:])]
        left = reduce(join_fragments, parts)
        right = reduce(lambda x, y: join_fragments(y, x), parts[::-1])
        for got in (close(left), close(right)):
            assert all(np.array_equal(x, y) for x, y in zip(got, whole_groups(a, b), strict=True))


def test_empty_table(spark, tmp_path, tokenizer_dir):
    assert result(spark, tmp_path, {}, tokenizer_dir) == {}


def test_texts_aligned_word_by_word_equal_texts_aligned_whole(tokenizer_dir):
    rng = random.Random(3)
    parts = ["a", " ", "  ", "the", "\n", "\u00a0", "é", "'s", "1", "x", "\u3000", "\t", "!", " I'm", "日本", "\x1c", "\x85"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(2000)]
    texts += ["a\u2581b c", "a b"]                      # the first is not spelled by its pieces and has no groups
    for block in (texts[:-2], texts[-3:]):
        for text, got in zip(block, token_alignment.align_texts(tokenizer_dir, block), strict=True):
            a, b, intact = token_alignment.tokens_of(tokenizer_dir, b" " + text.encode())
            want = token_alignment.whole_groups(a, b) if intact and text else token_alignment.NO_TOKENS
            assert got[:4] == want[:4] and got.pairs.tolist() == want.pairs.tolist() and got.counts.tolist() == want.counts.tolist()
