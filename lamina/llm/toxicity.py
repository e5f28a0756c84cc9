"""Score texts for toxicity with a lexicon that also catches misspelled and inflected terms.

The terms form a trie. Its intersection with Levenshtein automata is compiled into
one table, which reads all words of a batch side by side, one character at a time.
A hit counts by its context: hits close to others count more, hits between quotation
marks count less. Terms and weights are learned from labelled documents.

Defined results: a null or empty text has no hits and gets the score of such texts.
Documents without a label are scored like all others. An empty table gives an
empty result; without labels of both kinds every score is 0. Other columns are
ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .labelled_sample import bounded_sample, held_out
from .shared_tables import lookup, whole_row, written
from .text_arrays import split_words, text_slices

#: Labelled documents of each kind that terms and weights are learned from.
SAMPLE = 4_000
#: A term occurs at least this many times as often in toxic documents as in others.
LEAST_RATIO = 20.0
#: Its documents would be toxic by chance with at most a probability of exp(-EVIDENCE).
EVIDENCE = 12.0
#: Letters in the shortest stem (shorter terms are whole words), in the shortest term that may be misspelled, and in the
#: longest stem tried. No common word has more, and as stems match with any ending, misspellings further on in a word are found all the same.
SHORTEST, FUZZY_FROM, LONGEST = 4, 5, 64
#: Words of the phrases by which near copies are known.
PHRASE = 5
#: Share of a stem's documents that a longer term must cover to replace it.
COVER = 0.9
#: Words around a hit that are its context; weight of a quoted hit, and what each other hit nearby adds.
CONTEXT, QUOTED, NEARBY = 8, 0.25, 0.5
#: Marks the end of a whole word; a term without it is a stem and matches every word that begins so.
END = "$"
QUOTES = re.compile("[\"'“”„‘’‚«»‹›]")


@dataclass(frozen=True)
class Automaton:
    """``step[state, letter]`` is the next state; ``term[state]`` is 1 + the term if a word may end there."""

    letters: dict[str, int]
    step: np.ndarray
    term: np.ndarray
    classes: np.ndarray = field(repr=False)


def compile_terms(terms: list[str], misspelled: set[str]) -> Automaton:
    """One table for all terms; those in ``misspelled`` also match with one letter added, lost or changed, stems before any ending."""
    plain = [t.removesuffix(END) for t in terms]
    letters = {c: k for k, c in enumerate(sorted(set("".join(plain))), 1)}
    other = len(letters) + 1
    children: list[dict[int, int]] = [{}, {}]
    ends: dict[int, int] = {}
    stems = set()
    for number, (term, word) in enumerate(zip(terms, plain, strict=True), 1):
        node = int(term in misspelled)  # Exact terms and others have a root each.
        for c in word:
            if letters[c] not in children[node]:
                children[node][letters[c]] = len(children)
                children.append({})
            node = children[node][letters[c]]
        ends.setdefault(node, number)
        if not term.endswith(END):
            stems.add(node)

    def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With the places reached when the text lacks a letter of the term."""
        return frozenset(places | {(child, 0) for node, left in places if left for child in children[node].values()})

    start = closed({(0, 0), (1, 1)})
    states, queue, step = {frozenset(): 0, start: 1}, [start], {0: [0] * (other + 1)}
    while queue:
        places = queue.pop()
        row = [0]
        for letter in range(1, other + 1):
            reached = {(node, left) for node, left in places if node in stems}
            for node, left in places:
                if letter in children[node]:
                    reached.add((children[node][letter], left))
                if left:
                    reached |= {(node, 0), *((child, 0) for child in children[node].values())}
            after = closed(reached)
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row.append(states[after])
        step[states[places]] = row
    term = np.zeros(len(states), np.int32)
    for places, state in states.items():
        # A place with an edit left is an exact match, which goes before others.
        hits = sorted((-left, ends[node]) for node, left in places if node in ends)
        term[state] = hits[0][1] if hits else 0
    classes = np.zeros(1 << 16, np.uint16 if other < 1 << 16 else np.int32)
    for code in range(1 << 16):
        c = chr(code)
        classes[code] = letters.get(c.lower(), other) if c.isalnum() else 0
    return Automaton(letters, np.array([step[k] for k in range(len(step))], np.int32), term, classes)


def find_terms(automaton: Automaton, codes: np.ndarray, ends: np.ndarray):
    """Words of the texts (code points), and for each hit the word's number and the term."""
    classes = automaton.classes[np.minimum(codes, 0xFFFF)]
    words = split_words(classes, ends, np.arange(int(automaton.classes.max()) + 1) == 0)
    state, alive, at = np.ones(len(words.start), np.int32), np.arange(len(words.start)), words.start.copy()
    while len(alive):
        state[alive] = automaton.step[state[alive], classes[at]]
        at += 1
        going = (state[alive] > 0) & (at < words.end[alive])
        alive, at = alive[going], at[going]
    term = automaton.term[state]
    hits = np.flatnonzero(term)
    return words, hits, term[hits] - 1


def _opens(text: str, at: int) -> bool | None:
    """Whether the mark at ``at`` opens a quotation (true) or closes one; None for an apostrophe.

    Languages use the same marks either way, so what stands beside a mark decides.
    """
    before, after = text[at - 1 : at].isalnum(), text[at + 1 : at + 2].isalnum()
    if before and after:
        return None
    if before or after:
        return after
    spaced = not text[at - 1 : at].strip()
    return text[at] in "«‹" if spaced and not text[at + 1 : at + 2].strip() else spaced


def inside_quotation(text: str, start: int, end: int) -> bool:
    """Whether the nearest mark before the span opens a quotation and the nearest one after it closes one."""
    marks = [(m.start(), opens) for m in QUOTES.finditer(text) if (opens := _opens(text, m.start())) is not None]
    left, right = [opens for at, opens in marks if at < start], [opens for at, opens in marks if at >= end]
    return bool(left and right and left[-1] and not right[0])


def _hits(automaton: Automaton, rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray):
    """For each hit of the texts: its text, term and weight in context."""
    raw = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][ends]
    words, hits, terms = find_terms(automaton, raw, ends)
    doc = np.searchsorted(words.of, hits, "right") - 1
    first, last = np.maximum(hits - CONTEXT, words.of[doc]), np.minimum(hits + CONTEXT + 1, words.of[doc + 1])
    near = np.searchsorted(hits, last) - np.searchsorted(hits, first) - 1
    quoted = np.zeros(len(hits), bool)
    for k, (a, b, c, d) in enumerate(zip(words.start[first], words.start[hits], words.end[hits], words.end[last - 1], strict=True)):
        begin = max(a - 2, 0)
        quoted[k] = inside_quotation(raw[begin : d + 2].tobytes().decode("utf-32-le"), b - begin, c - begin)
    return doc, terms, np.where(quoted, QUOTED, 1.0) * (1 + NEARBY * near)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms in one automaton, and the logistic curve from a text's summed hits to its score."""

    automaton: Automaton
    base: float
    slope: float

    def scores(self, rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        doc, _, weight = _hits(self.automaton, rows, data, ends)
        strength = np.bincount(doc, weight, minlength=len(ends) - 1)
        return 1 / (1 + np.exp(-(self.base + self.slope * np.log1p(strength))))


def _evidence(a: int, b: int, share: float) -> float:
    """Negative logarithm of a bound on the chance that ``a`` of ``a + b`` documents are toxic, given their share."""
    part = a / (a + b)
    return a * np.log(part / share) + (b * np.log((1 - part) / (1 - share)) if b else 0.0)


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> list[str]:
    """Terms from the documents per stem: the shortest telling stems, each made as long as its documents allow."""
    telling = {
        stem for stem, (a, b) in counts.items()
        if a and a / toxic >= LEAST_RATIO * b / clean and _evidence(a, b, toxic / (toxic + clean)) >= EVIDENCE
    }
    longer = defaultdict(list)
    for stem in telling:
        longer[stem[:-1]].append(stem)
    chosen = []
    for stem in sorted(s for s in telling if s[:-1] not in telling):
        while best := max(longer[stem], key=lambda s: (counts[s][0], s), default=None):
            if counts[best][0] < COVER * counts[stem][0]:
                break
            stem = best
        chosen.append(stem)
    return chosen


def _stem_counts(sample: DataFrame) -> DataFrame:
    """``stem, toxic, clean``: documents of each kind in which a word begins with the stem."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    marked = sample.select("toxic", F.explode(words).alias("word")).groupBy("toxic", "word").count().where("word != ''")
    whole = F.concat("word", F.lit(END))
    lengths = F.sequence(F.least(F.length(whole), F.lit(SHORTEST)), F.least(F.length(whole), F.lit(LONGEST)))
    stems = marked.select("toxic", "count", F.explode(F.transform(lengths, lambda n: F.substring(whole, F.lit(1), n))).alias("stem"))
    of = lambda kind: F.sum(F.when(F.col("toxic") == kind, F.col("count")).otherwise(0))
    return stems.groupBy("stem").agg(of(1).alias("a"), of(0).alias("b"))


def _without_copies(sample: DataFrame) -> DataFrame:
    """One of each group of texts whose least hash of ``PHRASE`` words in a row is equal: near copies are no evidence of their own."""
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (PHRASE - 1), F.lit(1)))
    least = F.array_min(F.transform(starts, lambda n: F.xxhash64(F.slice("words", n, PHRASE))))
    return sample.withColumn("words", words).withColumn("least", least).dropDuplicates(["toxic", "least"]).select(sample.columns)


def _sample_hits(automaton: Automaton):
    def run(batches):
        for texts in text_slices(batches):
            doc, terms, weight = _hits(automaton, texts.rows, texts.data, texts.ends)
            doc = np.r_[np.arange(len(texts.rows)), doc]  # Each text has a row, whether it has hits or not.
            none = np.zeros(len(texts.rows))
            yield pa.record_batch([
                texts.rows.column("doc_id").take(pa.array(doc)), texts.rows.column("toxic").take(pa.array(doc)).cast(pa.int32()),
                pa.array(np.r_[none - 1, terms].astype(np.int32)), pa.array(np.r_[none, weight]),
            ], names=["doc_id", "toxic", "term", "weight"])

    return run


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Base and slope of a logistic curve, with a small penalty so that perfect separation stays finite."""
    design, w = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ w))
        gradient = design.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """A model from a bounded sample of labelled documents; None without both kinds."""
    chosen = written(bounded_sample(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "toxic", sample).distinct(), "toxicity_labels")
    rows = written(documents.select("doc_id", "text").where("text IS NOT NULL").join(lookup(chosen), "doc_id"), "toxicity_sample")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    texts = written(_without_copies(rows), "toxicity_texts")
    # Fewer toxic documents than this are no evidence, even without clean ones.
    fewest = EVIDENCE / np.log1p(sizes[0] / sizes[1])
    frequent = _stem_counts(texts).where((F.col("a") >= float(fewest)) & (F.col("a") / sizes[1] >= LEAST_RATIO * F.col("b") / sizes[0]))
    counts = {r.stem: (r.a, r.b) for r in frequent.collect()}
    terms = choose_terms(counts, sizes[1], sizes[0])
    fuzzy = {t for t in terms if len(t.removesuffix(END)) >= FUZZY_FROM}
    schema = "doc_id long, toxic int, term int, weight double"
    automaton = compile_terms(terms, fuzzy)
    # A term whose misspellings are common in clean documents must match exactly. Its hits may then go to another term, so look again.
    while fuzzy:
        hits = texts.mapInArrow(_sample_hits(automaton), schema).where("term >= 0").groupBy("term").agg(
            F.count_distinct(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("a"), F.count_distinct(F.when(F.col("toxic") == 0, F.col("doc_id"))).alias("b")
        ).collect()
        common = fuzzy & {terms[r.term] for r in hits if r.a / sizes[1] < LEAST_RATIO * r.b / sizes[0]}
        if not common:
            break
        fuzzy -= common
        automaton = compile_terms(terms, fuzzy)
    strengths = rows.mapInArrow(_sample_hits(automaton), schema).groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.sum("weight").alias("x")).collect()
    base, slope = _logistic(np.log1p([r.x for r in strengths]), np.array([r.toxic for r in strengths], float))
    return ToxicityModel(automaton, base, slope)


def _scores(model):
    def run(batches):
        known = model.value
        for texts in text_slices(batches):
            scores = known.scores(texts.rows, texts.data, texts.ends) if known else np.zeros(len(texts.rows))
            yield pa.record_batch([texts.rows.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score, predicted`` for every text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    scored = documents.select("doc_id", "text").mapInArrow(_scores(shared), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _learnable(labels: DataFrame) -> DataFrame:
    not_held_out: Column = ~held_out(F.col("doc_id"))
    return labels.where(not_held_out)


def acceptable_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not predicted toxic, with their columns."""
    rejected = score_toxicity(documents, learn_toxicity(documents, _learnable(labels))).where("predicted = 1").select(F.col("doc_id").alias("rejected_id"))
    rows = documents.select(whole_row(), F.col("doc_id").alias("id"))
    return rows.join(rejected, F.col("id").eqNullSafe(F.col("rejected_id")), "left_anti").select("row.*")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    model = learn_toxicity(documents, _learnable(read_table(spark, base_dir, "labels")))
    return score_toxicity(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
