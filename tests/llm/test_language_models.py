from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_models import partial_match_scores, word_frequency_scores
from tallyhouse.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document,
    prose,
    read_documents,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows

END = 256


class ReferencePPM:
    """Textbook PPM model that backs off to shorter contexts with symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.trie[context[start:]][symbol] += 1

    def events(self, text):
        symbols = (*[END] * self.order, *(text or "").encode().lower(), END)
        positions = range(self.order, len(symbols))
        return [(symbols[i - self.order : i], symbols[i]) for i in positions]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n for s, n in self.trie[context[start:]].items() if s not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            if counts:
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (257 - len(excluded))

    def score(self, text):
        return sum(
            n * log10(self.probability(*e))
            for e, n in Counter(self.events(text)).items()
        )


def reference_tokens(text):
    return [word.encode().lower() for word in split_words(text)] + [END]


def reference_word_scores(text, counts):
    tokens = reference_tokens(text)
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    score = sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), total, score


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePPM(["abracadabra", "abc"], 2)
    for context in (tuple(b"ab"), tuple(b"zb"), tuple(b"zz"), (END, END)):
        assert sum(
            model.probability(context, symbol) for symbol in range(257)
        ) == pytest.approx(1)


def test_scores_match_reference_models(spark, tmp_path):
    held_out = [i for i in range(200) if crc32(str(i).encode()) % 5 == 1]
    unseen_texts = [*EDGE_CASE_TEXTS, "qzx jvk", "ab" * 60_000, prose(99)]
    rows = [(i, prose(i, 30)) for i in range(40) if i not in held_out]
    rows += [(1001, None), (1002, "Y" * 100), *zip(held_out, unseen_texts)]
    train_texts = [
        text for i, text in [*rows, rows[0]] if crc32(str(i).encode()) % 5 != 1
    ]
    model = ReferencePPM(train_texts, 4)
    counts = Counter(token for text in train_texts for token in reference_tokens(text))
    expected = [
        (
            i,
            crc32(str(i).encode()) % 5 == 1,
            *reference_word_scores(text, counts),
            model.score(text),
        )
        for i, text in [*rows, rows[0]]
    ]
    expected.append(
        (None, None, *reference_word_scores("no id", counts), model.score("no id"))
    )
    docs = [document(*row) for row in [*rows, rows[0], (None, "no id")]]
    assert_same_rows(
        language_model_scores(spark, write_tables(tmp_path, documents=docs)), expected
    )


@pytest.mark.parametrize("order", [0, 6])
def test_tokens_beyond_common_token_limit_are_joined(spark, tmp_path, order):
    texts = [prose(i, 20) for i in range(12)]
    docs = read_documents(spark, tmp_path, [document(*row) for row in enumerate(texts)])
    scores = partial_match_scores(docs, F.col("doc_id") < 8, order, common_tokens=5)
    model = ReferencePPM(texts[:8], order)
    assert_same_rows(
        scores.select("doc.key", "score"), list(enumerate(map(model.score, texts)))
    )


def test_empty_training_set_gives_uniform_distribution(spark, tmp_path):
    docs = read_documents(spark, tmp_path, [document(1, "a b")])
    scores = partial_match_scores(docs, F.lit(False), 1)
    assert scores.first().score == pytest.approx(-4 * log10(257))
    assert word_frequency_scores(docs, F.lit(False)).first()[1:] == (3, 0, 0, 0.0)
