"""Personal identifiers in texts: those of a known form, and others that stand where such ones stand.

E-mail addresses, IP addresses, card numbers and phone numbers of strict form are found by rules. They are the seeds: the
words before them become patterns ("reach me at", "card no."), and a pattern is trusted by how often an
identifier follows its words anywhere in the corpus. Trusted patterns vouch for strings of a looser form, such
as a number without country code or an address written with "(at)"; these in turn vouch for further patterns,
over a few rounds of scoring the graph of patterns and strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.words import run_hashes, sliced, windows
from feedloom.session import checkpoint_dir, stash

KINDS = ["email", "ip", "card", "phone"]
# A pattern is the last one, two or three words before an identifier.
PATTERN_WORDS = (1, 2, 3)
# Different identifiers that a pattern must have been seen with, and the share of its occurrences they must make up.
LEAST_IDENTIFIERS = 3
TRUSTED = 0.5
ROUNDS = 3
# Bits of the filter that tells which words before an identifier are worth counting in all texts.
FILTER_BITS = 1 << 24

# Possessive repeats and the look-behinds keep the search linear in texts that are one long run of letters or digits.
_DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_AT_ONCE = re.compile(rf"[A-Za-z0-9._%+-]++@{_DOMAIN}")
_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_AT_ONCE.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Looser forms, which count only where a trusted pattern vouches for them.
_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[(\[{]at[)\]}] ?)[\w-]++(?:\.[\w-]++| ?[(\[{]dot[)\]}] ?[\w-]++)*+", re.IGNORECASE)
_LOOSE_IP = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ()./-]{0,2}[0-9])++")
_MAY_HOLD_ONE = re.compile(r"[0-9@]|[(\[{]at[)\]}]", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    found = _EMAIL.search(text)
    while found:
        yield found.span()
        # The next address may begin right where this one ends.
        found = _EMAIL_AT_ONCE.match(text, found.end()) or _EMAIL.search(text, found.end())


def strict_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind in KINDS, end)`` of all identifiers of strict form, by start, then kind."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def _loose_identifiers(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """``(start, end, possible kinds)`` of strings of a looser form that no strict identifier touches."""
    found = [(*m.span(), [0]) for m in _LOOSE_EMAIL.finditer(text)] if _MAY_HOLD_ONE.search(text) else []
    found += [(*m.span(), [1]) for m in _LOOSE_IP.finditer(text)] if ":" in text else []
    for match in _LOOSE_NUMBER.finditer(text):
        n = len(_NOT_DIGITS.sub("", match[0]))
        kinds = [2] * (12 <= n <= 19) + [3] * (6 <= n <= 15)
        if kinds and not text[match.end():match.end() + 1].isalnum():
            found.append((*match.span(), kinds))
    end_of_last, at = 0, 0
    for start, end, kinds in sorted(found):
        while at < len(strict) and strict[at][2] <= start:
            at += 1
        if start >= end_of_last and all(end <= other[0] or start >= other[2] for other in strict[at:at + len(KINDS)]):
            end_of_last = end
            yield start, end, kinds


def _patterns(text: str, starts: list[int]) -> list[list[int]]:
    """For each start of an identifier, the hashes of the last one, two and three words before it.

    An identifier within a word, after letters or digits, has none.
    """
    (_, words), = sliced(pa.array([text]), lower=True)
    hashes = words.hashes()
    byte_starts = np.cumsum([len(text[a:b].encode()) for a, b in zip([0, *starts], starts)])
    word = np.searchsorted(words.start, byte_starts, "right") - 1
    found = []
    for w, at in zip(word.tolist(), byte_starts.tolist()):
        lead = words.data[words.start[w]:at].tobytes().decode()
        sizes = [n for n in PATTERN_WORDS if n <= w] if not any(map(str.isalnum, lead)) else []
        found.append([int(run_hashes(hashes, np.array([w - n]), np.array([w]))[0].view(np.int64)) for n in sizes])
    return found


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_MENTION = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("seen", pa.string()), ("strict", pa.bool_()),
                      ("kinds", pa.list_(pa.int32())), ("patterns", pa.list_(pa.int64()))])
_FOUND = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("spans", pa.list_(_SPAN)), ("mentions", pa.list_(_MENTION))])
_FOUND_SQL = ("row long, doc_id long, spans array<struct<kind: int, start: int, end: int>>, mentions array<struct<start: int, end: int, "
              "seen: string, strict: boolean, kinds: array<int>, patterns: array<long>>>")


def _mentions(text: str, strict: list[tuple[int, int, int]]) -> list[dict]:
    found = sorted([(start, end, [kind], True) for start, kind, end in strict]
                   + [(*loose, False) for loose in _loose_identifiers(text, strict)])
    if not found:
        return []
    return [{"start": start, "end": end, "seen": text[start:end].lower(), "strict": known, "kinds": kinds, "patterns": own}
            for (start, end, kinds, known), own in zip(found, _patterns(text, [start for start, *_ in found]))]


def _read(docs: DataFrame) -> DataFrame:
    """Each document's strict identifiers, and all strings that may be one with the patterns before them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text, strict, mentions = text.as_py() or "", [], []
                if _MAY_HOLD_ONE.search(text):
                    strict = strict_identifiers(text)
                    mentions = _mentions(text, strict)
                rows.append({"row": row, "doc_id": doc_id, "mentions": mentions,
                             "spans": [{"kind": kind, "start": start, "end": end} for start, kind, end in strict]})
                row += 1
            yield pa.RecordBatch.from_pylist(rows, _FOUND)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, _FOUND_SQL)


def _pattern_counts(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, total``: how often each of ``patterns`` occurs in all texts.

    The driver gets a filter of fixed size that tells which hashes may be asked for. What passes by chance is
    counted in vain, so the filter only saves work.
    """
    word, bit = F.pmod("pattern", F.lit(FILTER_BITS)), F.lit(64)
    rows = (patterns.select(F.floor(word / bit).alias("at"), F.expr("shiftleft(1L, cast(pattern & 63 as int))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    wanted = np.zeros(FILTER_BITS // 64, np.uint64)
    wanted[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in sliced(batch["text"], lower=True):
                hashes = words.hashes()
                keys = np.concatenate([windows(hashes, words.first, n)[1] for n in PATTERN_WORDS])
                keys = keys[(wanted[(keys % np.uint64(FILTER_BITS)) >> np.uint64(6)] >> (keys & np.uint64(63))) & np.uint64(1) > 0]
                keys, total = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(total, pa.int64())], ["pattern", "total"])

    counted = docs.select("text").mapInArrow(count, "pattern long, total long").groupBy("pattern").agg(F.sum("total").alias("total"))
    return counted.join(patterns.select("pattern").distinct(), "pattern", "left_semi")


def _vouched(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """``seen, kind`` of the strings of loose form that trusted patterns vouch for."""
    graph = (mentions.select("seen", "strict", F.explode("kinds").alias("kind"), "patterns")
             .select("seen", "strict", "kind", F.explode("patterns").alias("pattern"))
             .groupBy("pattern", "kind", "seen", "strict").agg(F.count("*").alias("times")).checkpoint())
    known = (graph.where("strict").groupBy("pattern", "kind").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_IDENTIFIERS)
             .select("pattern", "kind"))
    # Patterns that couldn't be trusted even if all strings after them were identifiers are out from the start.
    totals = stash(_pattern_counts(docs, known), "pattern-counts")
    hopeful = (graph.join(known, ["pattern", "kind"]).groupBy("pattern", "kind").agg(F.sum("times").alias("times"))
               .join(totals, "pattern").where(F.col("times") >= TRUSTED * (F.col("total") + 1)))
    graph = graph.join(hopeful.drop("times"), ["pattern", "kind"]).checkpoint()
    scored = graph.where("strict").select("seen", "kind", F.lit(1.0).alias("score")).distinct()
    found = None
    for _ in range(ROUNDS):
        known = scored if found is None else scored.unionByName(found)
        trust = F.sum(F.col("times") * F.col("score")) / (F.first("total") + 1)
        trusted = (graph.join(known, ["seen", "kind"]).groupBy("pattern", "kind")
                   .agg(trust.alias("trust"), F.count("*").alias("n"))
                   .where((F.col("trust") >= TRUSTED) & (F.col("n") >= LEAST_IDENTIFIERS)))
        doubt = F.exp(F.sum(F.log1p(-F.col("trust"))))
        found = (graph.where("NOT strict").join(trusted, ["pattern", "kind"]).groupBy("seen", "kind")
                 .agg((1 - doubt).alias("score")).checkpoint())
    return found.groupBy("seen").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def kind_name(kind: Column) -> Column:
    return F.get(F.array(*map(F.lit, KINDS)), kind)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``spans`` lists personal identifiers as ``kind, start, end, learned`` by start, then kind in the order of ``KINDS``;
    positions count characters, the end is exclusive. Identifiers of strict form are always listed and may overlap if
    their kinds differ; ``learned`` marks those of a looser form, which touch none of them.

    A null text counts as empty and has no spans. A string that is vouched for somewhere counts wherever it occurs;
    copies of a text vouch for a string only once, as patterns need several different identifiers.
    """
    checkpoint_dir(docs.sparkSession)
    read = stash(_read(docs), "identifiers")
    mentions = read.where(F.size("mentions") > 0).select("row", F.explode("mentions").alias("own")).select("row", "own.*")
    vouched = _vouched(docs, mentions)
    span = F.struct("kind", "start", "end", F.lit(True).alias("learned"))
    learned = (mentions.where("NOT strict").select("row", "seen", "start", "end").join(vouched, "seen")
               .groupBy("row").agg(F.collect_list(span).alias("learned")))
    strict = F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"], F.lit(False).alias("learned")))
    every = F.transform(F.concat(strict, F.coalesce("learned", F.array())), lambda s: F.struct(s["start"], s["kind"], s["end"], s["learned"]))
    named = F.transform(F.array_sort(every), lambda s: F.struct(
        kind_name(s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["learned"].alias("learned")))
    return read.join(learned, "row", "left").select("doc_id", named.alias("spans"))
