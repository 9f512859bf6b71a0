"""Text analysis of forum posts: token counts and part-of-speech tags.

The tagger is a hidden Markov model over Penn Treebank tags. It starts from rules:
a list of closed-class words, and the case, ending and place of other words. From
there it learns from all posts which tags follow each other and which words they
stand for, by expectation-maximisation. Frequent words are symbols of their own;
a rarer word stands for all rare words that the rules tag alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.markov import Model, improve, likeliest, model_of, small_batches
from starforge.session import checkpoint_root


def word_count(posts: DataFrame, field: str = "title") -> DataFrame:
    """Tokens split at every single space; case and punctuation are kept."""
    text = F.col(f"data.{field}")
    words = posts.where(text.isNotNull()).select(F.explode(F.split(text, " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# Closed-class English words and their Penn Treebank tags.
CLOSED_CLASS_WORDS = {
    "DT": ["a", "an", "the", "this", "that", "these", "those", "each", "every", "some", "any",
           "no", "all", "both", "either", "neither", "another"],
    "IN": ["of", "in", "on", "at", "by", "for", "with", "about", "against", "between", "into",
           "through", "during", "before", "after", "above", "below", "from", "up", "down", "over",
           "under", "since", "until", "while", "because", "although", "if", "than", "as", "like",
           "near", "without", "within", "upon", "across", "behind", "beyond", "among"],
    "CC": ["and", "or", "but", "nor", "yet", "so"],
    "PRP": ["i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them"],
    "PRP$": ["my", "your", "his", "its", "our", "their"],
    "MD": ["can", "could", "may", "might", "must", "shall", "should", "will", "would"],
    "VBZ": ["is", "has", "does"],
    "VBP": ["am", "are", "have", "do"],
    "VBD": ["was", "were", "had", "did"],
    "VB": ["be"],
    "VBN": ["been"],
    "TO": ["to"],
    "RB": ["not", "very", "too", "also", "just", "only", "never", "always", "often", "here",
           "there", "now", "then", "again", "still"],
    "WDT": ["which", "what", "whatever"],
    "WP": ["who", "whom", "whoever"],
    "WRB": ["when", "where", "why", "how"],
    "UH": ["oh", "yes", "hello", "hey", "wow"],
}

# Letters and digits of any script form words; any other non-space character
# is a token of its own.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:['’][\p{L}\p{M}]+)*|[^\p{L}\p{M}\p{N}\s]"


TAGS = [*CLOSED_CLASS_WORDS, "NN", "NNS", "NNP", "NNPS", "JJ", "VBG", "CD", ".", ":", "SYM"]

# Other tags that a word may have which the rules tag by its form alone.
ALSO = {"NN": ["VB", "VBP", "JJ"], "NNS": ["VBZ"], "VBD": ["VBN", "JJ"], "VBG": ["NN"], "JJ": ["NN"]}

# Tags that often come next. The rules see single words, so they cannot know these.
OFTEN_NEXT = {"TO": ["VB"], "MD": ["VB", "RB"], "PRP": ["VBD", "VBP", "VBZ", "MD"], "DT": ["NN", "JJ", "NNS"],
              "PRP$": ["NN", "JJ", "NNS"], "VBP": ["VBN", "VBG", "RB"]}


def _rule_tag(t: Column, first: Column) -> Column:
    """The tag of a token by its own form; ``first`` tells whether it begins a sentence."""
    listed = F.create_map(*[F.lit(x) for tag, words in CLOSED_CLASS_WORDS.items() for w in words for x in (w, tag)])
    capital = t.rlike(r"^\p{Lu}") & ~first
    return (F.when(t.rlike(r"^[\p{N}]+$"), "CD")
            .when(t.rlike(r"^[.!?]$"), ".")
            .when(t.rlike(r"^[,;:]$"), ":")
            .when(t.rlike(r"^[^\p{L}\p{M}\p{N}]$"), "SYM")
            .when(listed[F.lower(t)].isNotNull(), listed[F.lower(t)])
            .when(capital & t.rlike(r"\p{L}s$") & (F.length(t) > 3), "NNPS")
            .when(capital, "NNP")
            .when(t.rlike(r"(?i)ly$"), "RB")
            .when(t.rlike(r"(?i)ing$"), "VBG")
            .when(t.rlike(r"(?i)ed$"), "VBD")
            .when(t.rlike(r"(?i)(ous|ful|ive|able|ible|al|ic)$"), "JJ")
            .when(t.rlike(r"(?i)[^s]s$"), "NNS")
            .otherwise("NN"))


def _tokens(text: Column) -> Column:
    """Tokens of a text, each with its tag by rule and whether it begins a sentence."""
    found = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)

    def described(token: Column, i: Column) -> Column:
        first = (i == 0) | F.coalesce(F.get(found, i - 1).isin(".", "!", "?"), F.lit(False))
        return F.struct(token.alias("token"), first.alias("first"), _rule_tag(token, first).alias("tag"))

    return F.transform(found, described)


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """``post_id`` and the ``tokens`` of its title and body; the body begins a sentence of its own."""
    nothing = F.array().cast("array<struct<token:string,first:boolean,tag:string>>")
    both = F.concat(*[F.coalesce(_tokens(F.col(f"data.{part}")), nothing) for part in ("title", "selftext")])
    checkpoint_root(posts.sparkSession)
    return posts.select("post_id", both.alias("tokens")).checkpoint()


class Tagger(NamedTuple):
    """The numbered words and the model; symbols after the words stand for rare words by rule tag."""

    words: dict[str, int]
    model: Model

    def symbol(self, token: str, first: bool, tag: int) -> int:
        found = self.words.get(token.lower()) if first else None
        return self.words.get(token, len(self.words) + tag) if found is None else found


def starting_tagger(tokens: DataFrame, vocabulary: int = 20_000) -> Tagger:
    """A tagger that follows the rules: counts of their tags, softened where a form has several readings.

    ``vocabulary`` bounds the words that get chances of their own, the most
    frequent ones, and with it the size of the model.
    """
    n, number = len(TAGS), {tag: i for i, tag in enumerate(TAGS)}
    readings = np.eye(n)
    for tag, others in ALSO.items():
        readings[number[tag], number[tag]] = 0.7
        readings[number[tag], [number[t] for t in others]] = 0.3 / len(others)

    inner = tokens.select(F.inline("tokens")).where("not first")
    words = [r[0] for r in inner.groupBy("token").count().orderBy(F.desc("count"), "token").limit(vocabulary).collect()]
    tagger = Tagger({word: i for i, word in enumerate(words)}, None)
    by_form = np.zeros((len(words) + n, n))
    by_form[len(words):] = np.eye(n)                        # a rule tag that no rare word has keeps a chance
    known = tokens.sparkSession.createDataFrame([(w,) for w in words], "token string")
    for token, tag, times in (inner.join(F.broadcast(known), "token").groupBy("token", "tag").count()
                              .toArrow().to_pandas().itertuples(index=False)):
        by_form[tagger.words[token], number[tag]] += times
    rare = inner.join(F.broadcast(known), "token", "left_anti").groupBy("tag").count().collect()
    for tag, times in rare:
        by_form[len(words) + number[tag], number[tag]] += times

    tags = F.col("tokens.tag")
    pairs = F.arrays_zip(F.concat(F.array(F.lit(None).cast("string")), tags).alias("before"), tags.alias("tag"),
                         F.col("tokens.first").alias("first"))
    start, move = np.ones(n), np.ones((n, n))
    for before, tag, first, times in (tokens.select(F.inline(pairs)).where("tag is not null")
                                      .groupBy("before", "tag", "first").count().collect()):
        if first:
            start[number[tag]] += times
        else:
            move[number[before], number[tag]] += times
    move = readings.T @ move @ readings
    for tag, others in OFTEN_NEXT.items():
        move[number[tag], [number[t] for t in others]] += move[number[tag]].sum() / len(others)
    return tagger._replace(model=model_of(start @ readings, move, by_form @ readings))


def numbered_batches(batches: Iterator[pa.RecordBatch], tagger: Tagger) -> Iterator[pa.RecordBatch]:
    """``batches`` with the ``symbols`` of their ``tokens`` and the ``lengths`` of the sentences, few rows at a time."""
    number = {tag: i for i, tag in enumerate(TAGS)}
    for batch in small_batches(batches):
        symbols, lengths = [], []
        for held in batch.column("tokens").to_pylist():
            symbols.append([tagger.symbol(t["token"], t["first"], number[t["tag"]]) for t in held])
            starts = [i for i, t in enumerate(held) if t["first"]]
            lengths.append(np.diff([*starts, len(held)]) if held else [])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(symbols, pa.list_(pa.int64())),
                                          pa.array(lengths, pa.list_(pa.int64()))],
                                         [*batch.schema.names, "symbols", "lengths"])


def numbered_sentences(tokens: DataFrame, tagger: Tagger) -> DataFrame:
    """``tokens`` with its ``symbols`` and the ``lengths`` of its sentences."""
    sent = tokens.sparkSession.sparkContext.broadcast(tagger.words)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return numbered_batches(batches, Tagger(sent.value, None))

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(work, f"{kind}, symbols array<long>, lengths array<long>")


def learn_tagger(tokens: DataFrame, rounds: int = 6, vocabulary: int = 20_000, weight: float = 50.0) -> Tagger:
    """Learn a tagger from the posts in ``tokens``, beginning with the rules.

    ``weight`` is how many observations of each tag the rules are worth.
    """
    first = starting_tagger(tokens, vocabulary)
    sentences = numbered_sentences(tokens, first).select("symbols", "lengths").checkpoint()
    model = first.model
    for _ in range(rounds):
        model, _ = improve(sentences, model, first.model, weight)
    return first._replace(model=model)


def tag_tokens(posts: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Every token of each post's title and body with its position and likeliest tag.

    Without a ``tagger``, one is learned from these posts first.
    """
    tokens = tokenize_posts(posts)
    tagger = tagger or learn_tagger(tokens)
    sent, names = posts.sparkSession.sparkContext.broadcast(tagger), np.array(TAGS)

    # Numbering and tagging share a step: two in a row would hold two Python processes for each task.
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in numbered_batches(batches, sent.value):
            symbols = batch.column("symbols")
            found = likeliest(sent.value.model, symbols.flatten().to_numpy(),
                              batch.column("lengths").flatten().to_numpy())
            ends = pa.array(np.cumsum([0, *(len(s) for s in symbols)]), pa.int32())
            words = batch.column("tokens").flatten().field("token")
            yield pa.RecordBatch.from_arrays(
                [batch.column("post_id"), pa.ListArray.from_arrays(ends, words),
                 pa.ListArray.from_arrays(ends, pa.array(names[found], pa.string()))], ["post_id", "words", "tags"])

    tagged = tokens.mapInArrow(work, "post_id string, words array<string>, tags array<string>")
    return (tagged.select("post_id", F.posexplode(F.arrays_zip(F.col("words").alias("token"), F.col("tags").alias("tag"))))
            .select("post_id", "pos", "col.token", "col.tag"))


def proper_noun_counts(tagged: DataFrame) -> DataFrame:
    """Words tagged as proper nouns (NNP or NNPS), counted over the corpus."""
    return (tagged.where(F.col("tag").isin("NNP", "NNPS")).groupBy("token")
            .agg(F.count(F.lit(1)).alias("n")))
