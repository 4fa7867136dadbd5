"""Token alignment against a plain restatement with two pointers."""

from __future__ import annotations

import collections
import os

from corpus import SCHEMA, documents

from feedloom.llm import alignment

# Texts that hold the strings of special tokens, uneven spaces, or characters that a piece model may change.
ODD_TEXTS = ["x<|endoftext|> y", "<s> </s>", " ", "  ", "a  b", " a", "a ", "a\n\n b\tc", "x▁y z", "日本 é🙂!?", "\x00 \x1c a", "it's 12,5"]


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def groups_and_links(ids_a, ids_b, bytes_a, bytes_b):
    groups, links, a, b = [([], [])], [], iter(ids_a), iter(ids_b)
    left_a = left_b = 0
    for _ in range(len(ids_a) + len(ids_b)):
        if left_a == left_b == 0 and groups[-1][0]:
            groups.append(([], []))
        if not left_a:
            now_a = next(a, None)
            if now_a is None:
                return groups[:-1], links
            left_a = len(bytes_a[now_a])
            groups[-1][0].append(now_a)
        if not left_b:
            now_b = next(b)
            left_b = len(bytes_b[now_b])
            groups[-1][1].append(now_b)
        links.append((now_a, now_b))
        step = min(left_a, left_b)
        left_a, left_b = left_a - step, left_b - step
    return groups, links


def test_alignment(spark):
    rows = documents() + [(8000 + i, text, "en", "a", 0) for i, text in enumerate(ODD_TEXTS)]
    both = alignment.Tokenizers(*paths())
    seen = []
    for doc_id, text, *_ in rows:
        a, b = both._ranked.encode_ordinary(" " + text) if text else [], both._pieces.encode(text or "")
        same = b"".join(both.bytes_b[i] for i in b) == b"".join(both.bytes_a[i] for i in a)
        seen.append((doc_id, *((a, b, *groups_and_links(a, b, both.bytes_a, both.bytes_b)) if a and same else ([], [], [], []))))
    count = collections.Counter(link for *_, links in seen for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    want = [(doc_id, len(a), len(b), len(groups), len(links), sum(count[link] == best[link[1]] for link in links), sum(count[link] for link in links),
             ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)) for doc_id, a, b, groups, links in seen]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for chunk_chars in (1, 5_000, 1 << 22):
        got = alignment.align(docs, *paths(), chunk_chars).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(n_a == 0 for _, n_a, *_ in want) == 4 and max(n_a for _, n_a, *_ in want) > 300
    assert alignment.align(docs.limit(0), *paths()).count() == 0
