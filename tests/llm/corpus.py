"""Synthetic text and vector helpers, and pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id LONG, text STRING"
VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def table(spark, schema, rows, partitions=3):
    """Create a DataFrame from tuples with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(partitions)


def add_extra_columns(df, *names):
    """Add constant string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def generate_random_words(rng, n_words):
    """Generate random words with a negligible chance of duplicates."""
    return [f"w{rng.getrandbits(40):x}" for _ in range(n_words)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_components(docs):
    """Map each document ID to the smallest ID in its connected component, linking at Jaccard similarity >= 0.75."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in docs}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 4 * n_shared >= 3 * len(shingles[left_id] | shingles[right_id]):
            min_root, max_root = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return component_ids


def remove_repeated_windows(texts, window_size):
    """Return each text's words, excluding those in any n-gram that occurs more than once in the corpus."""
    word_lists = [words_of(text) for text in texts]
    ngrams = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    remaining_words = []
    for words, doc_ngrams in zip(word_lists, ngrams):
        repeated_indices = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window_size)
        }
        remaining_words.append(
            [word for i, word in enumerate(words) if i not in repeated_indices]
        )
    return remaining_words


def brute_force_top_k(candidates, queries, k):
    """Return the top k dot-product matches as (query ID, rank, candidate ID, score), given lists of (ID, vector)."""
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        rows += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(rows)


def reference_terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_rates(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def reference_audit(docs, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    rows = []
    for lang, source, text in docs:
        term_counts[lang or ""][source or ""].update(reference_terms(text))
        doc_freqs[lang or ""].update(set(reference_terms(text)))
    for lang, sources in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]
        rates = {
            source: reference_rates(counts, vocabulary)
            for source, counts in sources.items()
        }
        baseline = reference_rates(sum(sources.values(), Counter()), vocabulary)
        for source, p in rates.items():
            other_rates = {other: q for other, q in rates.items() if other != source}
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in p)
                for other, q in other_rates.items()
            }
            terms = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in p
                if sources[source][t] and p[t] > baseline[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    (-value, item.encode()) for item, value in values.items()
                )[:limit]
                rows += [
                    (lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                ]
    return sorted(rows)
