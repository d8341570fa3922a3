"""A hashed maximum-entropy language model with class-factored softmax.

A token's probability is that of its class given the two tokens before it,
times that of the token within its class. Classes come from word endings, so
every word has one, seen or not. Both are softmaxes over hashed features of the
words before: the last word (n-gram) and the one before that (skip).

To avoid a sum over all words per token, classes are nested: the 64 classes are
halved until one is left, then its words, frequent ones in fewer steps. Each
step is a softmax over two halves, and a token's probability is the product.

Training has two parts. First, weights of class features are fitted to counts
of class triples. With these and the words' counts as a start, weights of word
features are then fitted to every token: tasks sum gradients over their texts,
which Spark adds up slot by slot.

Words end in groups that grow in number with the vocabulary. Within a group,
and for the unigram baseline, a token has its training count plus one, and one
more outcome stands for all unseen tokens. Less common words, of which many
share a group, are told apart by the words before them as well: by how often
each followed these in training. Those counts are split over tasks by group, so
they grow with the corpus and no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.common import documents, written
from wayline.llm.words import slices, split, sums

CLASSES = 64
#: Class 0 is the end of a text, which also stands before its first word.
END = 0
#: Hashed feature slots, each with one weight per class.
SLOTS = 1 << 12
EPOCHS, STEP = 25, 0.5
#: Strength of the Gaussian prior on weights, which keeps features rarely seen near 0.
PRIOR = 5.0
GRADIENT_TASKS = 6
#: Passes over all tokens for the weights of word features, and their prior.
WORD_EPOCHS, WORD_PRIOR = 2, 4.0
#: Weights of word features lie in rows of 16, one for each split of four levels.
ROW_LEVELS = 4
#: Bits of a word's hash that choose its group grow with the vocabulary between these bounds.
LEAST_GROUP_BITS, GROUP_BITS = 4, 11
#: At most so many bits of a feature's hash choose its slot.
SLOT_BITS = 21
#: Bits of a word's hash in its code; the class is above them.
CODE_BITS = 26
#: Tokens whose splits are worked out together, to bound memory.
TOKENS = 1 << 16
#: Tokens per task that fits weights of word features, where there are more than tasks at once.
TASK_TOKENS = 1 << 25
#: Words whose counts every task holds; those of others are split over tasks.
COMMON_WORDS = 1 << 18
#: How many tokens after a word the shares without that word weigh as much as.
SHARE_PRIOR = 1.0
#: Makes one 64-bit hash of a word's hash and the code of a word before it.
PAIR_FACTOR = np.int64(0x1E3779B97F4A7C15)
HOLDOUT_FOLDS, HELD_OUT = 7, 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training; one without an id is not."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(HOLDOUT_FOLDS)) == HELD_OUT, F.lit(False))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each distinct token, the place there of each token,
    texts in a row, and offsets between texts.

    Words are lower-cased (A-Z) and each text ends with one more token, the last of the distinct ones.
    """
    words = split(texts, lower=True)
    size = len(words.vocabulary)
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.vocabulary), np.uint64, size).view(np.int64)
    endings = pc.utf8_slice_codeunits(pa.array(words.vocabulary, pa.string()), -2).dictionary_encode()
    kinds = np.array([xxhash.xxh32_intdigest(e) % (CLASSES - 1) + 1 for e in endings.dictionary.to_pylist()], np.int64)[endings.indices.to_numpy()]
    places = np.insert(words.codes, words.offsets[1:], size)
    return np.append(own, 0), np.append(kinds, END), places, words.offsets + np.arange(len(words.offsets))


def history(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token and the one before that, ``END`` where its text has none."""
    before = np.concatenate([np.zeros(1, tokens.dtype), tokens[:-1]])  # a text follows the end of another
    skip = np.concatenate([np.zeros(1, tokens.dtype), before[:-1]])
    skip[before == END] = END
    return before, skip


def triples(kinds: np.ndarray) -> np.ndarray:
    """Each token's class with the two classes before it in its text, as one number."""
    before, skip = history(kinds)
    return (skip * CLASSES + before) * CLASSES + kinds


def coded(words: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Class and part of the hash of each token in 32 bits; 0 is the end of a text."""
    return (kinds << CODE_BITS | words & (1 << CODE_BITS) - 1).astype(np.uint32)


def counts(docs: DataFrame) -> DataFrame:
    """``word, kind, n`` of tokens of ``docs``, several rows a word; rows with
    ``codes`` hold a text each, and others with a null ``word`` count class
    triples in ``kind``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES**3, np.int64)

        def rows(word: pa.Array, kind: pa.Array, n: pa.Array, codes: pa.Array | None = None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([word, kind, n, pa.nulls(len(word), pa.binary()) if codes is None else codes], ["word", "kind", "n", "codes"])

        for texts in slices(batches):
            words, kinds, places, offsets = tokens(texts.column("text"))
            yield rows(pa.array(words), pa.array(kinds), pa.array(np.bincount(places, minlength=len(words))))
            none = pa.nulls(len(texts), pa.int64())
            codes = pa.py_buffer(coded(words, kinds)[places])
            yield rows(none, none, none, pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * offsets).astype(np.int32)), codes]))
            seen += np.bincount(triples(kinds[places]), minlength=len(seen))
        found = np.flatnonzero(seen)
        yield rows(pa.nulls(len(found), pa.int64()), pa.array(found), pa.array(seen[found]))

    return docs.select("text").mapInArrow(count, "word long, kind long, n long, codes binary")


def slots(context: np.ndarray) -> np.ndarray:
    """The feature slots of contexts ``skip * CLASSES + before``, one column per feature."""
    skip, before = context // CLASSES, context % CLASSES
    both = (context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    return np.stack([before, CLASSES + skip, 2 * CLASSES + both.astype(np.int64) % (SLOTS - 2 * CLASSES)], axis=1)


def class_log_probabilities(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    scores = weights[slots(context)].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(seen: DataFrame) -> np.ndarray:
    """Feature weights fitted to counts of class triples (``kind, n``).

    Each epoch is one job: tasks sum the gradient over their contexts and send
    the slots that these use, and the driver adds the few arrays. Steps are scaled per
    slot by its count and take momentum.
    """
    spark = seen.sparkSession
    context = F.floor(F.col("kind") / CLASSES)
    rows = seen.groupBy(context.alias("context")).agg(F.map_from_entries(F.collect_list(F.struct((F.col("kind") % CLASSES).cast("int"), "n"))).alias("next"))
    rows = written(rows.select("context", F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda c: F.coalesce(F.try_element_at("next", c), F.lit(0))).alias("next")).repartition(GRADIENT_TASKS, "context"), "class-contexts")
    weights, speed = np.zeros((SLOTS, CLASSES)), np.zeros((SLOTS, CLASSES))
    for _ in range(EPOCHS):
        shared = spark.sparkContext.broadcast(weights)

        def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((SLOTS, CLASSES + 1))
            for batch in batches:
                context = batch.column("context").to_numpy()
                n = batch.column("next").flatten().to_numpy().reshape(-1, CLASSES)
                size = n.sum(axis=1, keepdims=True)
                change = np.hstack([n - size * np.exp(class_log_probabilities(shared.value, context)), size])
                for feature in slots(context).T:
                    np.add.at(total, feature, change)
            used = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_pydict({"slots": [used.tobytes()], "gradient": [total[used].tobytes()]})

        total = np.zeros((SLOTS, CLASSES + 1))
        for used, part in rows.mapInArrow(gradient, "slots binary, gradient binary").collect():
            total[np.frombuffer(used, np.int64)] += np.frombuffer(part).reshape(-1, CLASSES + 1)
        slope = total[:, :-1] - PRIOR * weights
        speed = 0.8 * speed + STEP * slope / (total[:, -1:] + PRIOR * CLASSES) * CLASSES / 3
        weights = weights + np.clip(speed, -2, 2)
        shared.destroy()
    return weights


@dataclass
class Model:
    """How tokens are reached by splits, and what each split's log-odds add up from.

    Splits are numbered like a heap: split ``i`` leads to ``2 * i`` and ``2 * i + 1``.
    """

    #: Bits of a word's hash that choose its group within its class.
    bits: int
    #: Per group: the way to it below a leading 1, padded to ``levels`` bits, and its length.
    paths: np.ndarray
    depths: np.ndarray
    levels: int
    #: Per group: log of its training count, each word and the unseen one counted once more.
    sizes: np.ndarray
    #: Log-odds at the start: of splits of classes by the two classes before, and of splits of groups.
    class_odds: np.ndarray
    group_odds: np.ndarray
    #: Weights of hashed word features.
    weights: np.ndarray


def halved(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Paths, depths and log-odds of splits for groups of ``sizes`` (a row per
    class), and the number of levels.

    Groups are split where half the tokens lie on either side. Every group also
    counts as a quarter of an average one, which bounds the length of the way to rare ones.
    """
    groups = sizes.shape[1]
    order = (np.argsort(-sizes, axis=1, kind="stable") + np.arange(CLASSES)[:, None] * groups).ravel()
    total = np.concatenate([[0], np.cumsum(sizes.ravel()[order])])
    weight = np.concatenate([[0], np.cumsum((sizes / sizes.sum(axis=1, keepdims=True) + 0.25 / groups).ravel()[order])])
    nodes = np.full(CLASSES * groups, CLASSES + END)  # the end of a text is alone in its class
    split, odds = [], []
    node, low = np.arange(1, CLASSES) + CLASSES, np.arange(1, CLASSES) * groups
    high = low + groups
    while len(node):
        one = high - low == 1
        nodes[order[low[one]]] = node[one]
        node, low, high = node[~one], low[~one], high[~one]
        middle = np.clip(np.searchsorted(weight, (weight[low] + weight[high]) / 2), low + 1, high - 1)
        split.append(node)
        odds.append(np.log((total[high] - total[middle]) / (total[middle] - total[low])))
        node, low, high = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([low, middle]), np.concatenate([middle, high])
    depths = np.frexp(nodes)[1] - 1
    levels = int(depths.max())
    group_odds = np.zeros(1 << levels, np.float32)
    group_odds[np.concatenate(split)] = np.concatenate(odds)
    return nodes << levels - depths, depths.astype(np.uint8), group_odds, levels


def class_splits(logs: np.ndarray) -> np.ndarray:
    """Log-odds of each split of the classes, from log probabilities of classes (a row per context)."""
    chances = np.exp(logs)
    odds = np.zeros(logs.shape, np.float32)
    while chances.shape[1] > 1:
        left, right = chances[:, ::2], chances[:, 1::2]
        odds[:, left.shape[1] : 2 * left.shape[1]] = np.log(right / left)
        chances = left + right
    return odds


def mixed(values: np.ndarray) -> np.ndarray:
    """A 32-bit hash of 32-bit numbers."""
    values = values * np.uint32(0x9E3779B1)
    return (values ^ values >> np.uint32(15)) * np.uint32(0x85EBCA77)


def splits(codes: np.ndarray, model: Model) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The splits on the way to each token of whole texts, many tokens at a time:
    places of the tokens, slots of their features (a row per feature), whether
    they lie in the second half, and the log-odds of that."""
    rows = np.uint32((len(model.weights) >> ROW_LEVELS) - 1)
    weighted = model.weights.any()
    for at in range(0, len(codes), TOKENS):
        start = max(at - 2, 0)
        own = codes[at : at + TOKENS]
        before, skip = (tokens[at - start :] for tokens in history(codes[start : at + TOKENS]))
        groups = (own >> np.uint32(CODE_BITS)).astype(np.int64) << model.bits | own & np.uint32((1 << model.bits) - 1)
        order = np.argsort(model.levels - model.depths[groups], kind="stable")  # longest ways first
        places, paths = order + at, model.paths[groups[order]]
        left = len(own) - np.cumsum(np.bincount(model.depths[groups], minlength=model.levels + 1))
        features = np.stack([mixed(before), mixed(~skip)])[:, order]
        context = ((skip >> np.uint32(CODE_BITS)) * np.uint32(CLASSES) + (before >> np.uint32(CODE_BITS))).astype(np.int64)[order] * CLASSES
        for level in range(model.levels):
            n = left[level]
            if not n:
                break
            node = paths[:n] >> model.levels - level
            inner = level % ROW_LEVELS
            if not inner:
                row = ((features[:, :n] ^ mixed(node.astype(np.uint32))) & rows).astype(np.int64) << ROW_LEVELS
            slots = row[:, :n] | (node & (1 << inner) - 1 | 1 << inner)
            odds = model.class_odds.take(context[:n] + node) if 1 << level < CLASSES else model.group_odds.take(node)
            for feature in slots if weighted else ():
                odds += model.weights.take(feature)
            yield places[:n], slots, (paths[:n] >> model.levels - level - 1 & 1).astype(bool), odds


def log_probabilities(codes: np.ndarray, model: Model) -> np.ndarray:
    """Log probability of each token's group."""
    logs = np.zeros(len(codes))
    for places, _, second, odds in splits(codes, model):
        logs[places] -= np.log1p(np.exp(np.where(second, -odds, odds)))
    return logs


def fit_words(texts: DataFrame, n_tokens: int, model: Model) -> Model:
    """``model`` with weights of word features fitted to ``texts`` (``codes``).

    Each pass moves every weight by its gradient over its curvature. Tasks sum
    both over their texts, and Spark adds the sums in parts of the table.
    """
    spark = texts.sparkSession
    size = len(model.weights)
    part = min(size, 1 << 16)
    # each task sends a whole table, so their number follows the tokens, not the files
    texts = texts.coalesce(max(spark.sparkContext.defaultParallelism, n_tokens // TASK_TOKENS))

    for _ in range(WORD_EPOCHS):
        shared = spark.sparkContext.broadcast(model)

        def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, np.complex64)  # gradient and curvature side by side
            for batch in batches:
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint32)
                for _, slots, second, odds in splits(codes, shared.value):
                    chance = 1 / (1 + np.exp(-odds))
                    change = np.empty(len(odds), np.complex64)
                    change.real, change.imag = second - chance, chance * (1 - chance)
                    for feature in slots:
                        np.add.at(total, feature, change)
            for at in range(0, size, part):
                yield pa.RecordBatch.from_pydict({"at": [at], "sums": [total[at : at + part].tobytes()]})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for at, added in zip(batch.column("at").to_pylist(), batch.column("sums")):
                    totals[at] = totals.get(at, 0) + np.frombuffer(added.as_buffer(), np.complex64)
            for at, total in totals.items():
                slope = total.real - WORD_PRIOR * shared.value.weights[at : at + part]
                yield pa.RecordBatch.from_pydict({"at": [at], "change": [(slope / (3 * total.imag + WORD_PRIOR)).astype(np.float32).tobytes()]})

        weights = model.weights.copy()
        found = texts.mapInArrow(gradient, "at long, sums binary").repartition("at").mapInArrow(add, "at long, change binary")
        for at, change in found.collect():
            weights[at : at + part] += np.clip(np.frombuffer(change, np.float32), -2, 2)
        shared.destroy()
        model = replace(model, weights=weights)
    return model


def fitted(texts: DataFrame, words: DataFrame, kinds: DataFrame, n_tokens: int, vocabulary: int) -> Model:
    """The model of ``texts``, given counts of their words and class triples."""
    bits = min(max((vocabulary // CLASSES).bit_length() - 2, LEAST_GROUP_BITS), GROUP_BITS)
    sizes = np.ones(CLASSES << bits)
    group = F.col("kind") * (1 << bits) + F.col("word").bitwiseAND((1 << bits) - 1)
    found = words.groupBy(group.alias("place")).agg((F.sum("n") + F.count("*")).alias("n")).toPandas()
    sizes[found["place"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    paths, depths, group_odds, levels = halved(sizes.reshape(CLASSES, -1))
    class_odds = class_splits(class_log_probabilities(train(kinds), np.arange(CLASSES**2))).ravel()
    weights = np.zeros(1 << min(max(vocabulary.bit_length() + 2, 12), SLOT_BITS), np.float32)
    return fit_words(texts, n_tokens, Model(bits, paths, depths, levels, np.log(sizes), class_odds, group_odds, weights))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``group``, in pieces that cut no group."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column("group").to_numpy()
        start = int(np.searchsorted(groups, groups[-1]))
        if start or kept and kept[-1].column("group")[-1].as_py() != groups[0]:
            yield pa.Table.from_batches([*kept, batch.slice(0, start)])
            kept = []
        kept.append(batch.slice(start))
    if kept:
        yield pa.Table.from_batches(kept)


def group_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per token of less common words (``row, group, word, context, trained``,
    sorted by group): ``row``, its word's training count ``n``, and ``share``, the
    log10 of its group's size in such words times its probability among them.

    The share by counts is the prior for that after the word two before, which is
    the prior for that after the last word.
    """
    for rows in whole_groups(batches):
        group, word, context = (rows.column(name).to_numpy() for name in ("group", "word", "context"))
        trained = rows.column("trained").to_numpy().astype(np.float64)

        def seen(keys: np.ndarray) -> np.ndarray:
            places = np.unique(keys, return_inverse=True)[1]
            return np.bincount(places, trained)[places]

        n = seen(word)
        first = np.unique(word, return_index=True)[1]
        inner = group - group[0]
        sizes = 1 + np.bincount(inner[first], np.where(n[first] > 0, n[first] + 1, 0), int(inner[-1]) + 1)[inner]
        share = (n + 1) / sizes
        for before in (context >> 32, context & 0xFFFFFFFF):
            both = seen(word * PAIR_FACTOR + before)
            share = (both + SHARE_PRIOR * share) / (seen(group << 32 ^ before) + SHARE_PRIOR)
        yield pa.RecordBatch.from_pydict({"row": rows.column("row").combine_chunks(), "n": n.astype(np.int64), "share": np.log10(sizes * share)})


def scored(docs: DataFrame, most_common: int = COMMON_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``; scores are log10 probabilities.

    Documents outside the held-out fold train the model. A null text is
    empty and has one token, its end. Repeated rows count and are scored once
    each. Tasks hold the counts of at most ``most_common`` words.
    """
    spark = docs.sparkSession
    seen = written(counts(docs.filter(~held_out(F.col("doc_id")))), "training-tokens")
    texts = seen.filter("codes IS NOT NULL").select("codes")
    totals = written(seen.filter("codes IS NULL").groupBy("word", "kind").agg(F.sum("n").alias("n")), "token-counts")
    words, kinds = totals.filter("word IS NOT NULL"), totals.filter("word IS NULL").select("kind", "n")
    total, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = fitted(texts, words, kinds, total, vocabulary)
    common = _common_words(words, most_common)
    shared = spark.sparkContext.broadcast((model, *common))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, logs = shared.value
        for rows in slices(batches):
            words, kinds, places, offsets = tokens(rows.column("text"))
            at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            common = known[at] == words if len(known) else np.zeros(len(words), bool)
            counted = np.where(common, logs[at] if len(known) else 0.0, 0.0)
            groups = kinds << model.bits | words & (1 << model.bits) - 1
            found = common[places]
            rare = np.concatenate([[0], np.cumsum(~found)])[offsets]
            codes = coded(words, kinds)[places]
            chosen = log_probabilities(codes, model) - model.sizes[groups][places]
            before, skip = (tokens[~found].astype(np.int64) for tokens in history(codes))
            others = pa.StructArray.from_arrays([pa.array(values) for values in (groups[places[~found]], words[places[~found]], skip << 32 | before)], ["group", "word", "context"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_tokens": np.diff(offsets),
                "n_common": sums(found.astype(np.int64), offsets),
                "common_logs": sums(counted[places], offsets),
                "group_logs": sums(chosen / np.log(10), offsets),
                "rare": pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), others),
            })

    parts = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, n_common long, common_logs double, group_logs double, rare array<struct<group: long, word: long, context: long>>")
    parts = written(parts.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = parts.select("row", (~held_out(F.col("doc_id"))).alias("trained"), F.inline("rare"))
    rare = rare.repartition("group").sortWithinPartitions("group").mapInArrow(group_shares, "row long, n long, share double")
    rare = rare.groupBy("row").agg(F.count_if(F.col("n") > 0).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.sum("share").alias("shares"))
    logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        (F.col("common_logs") + F.coalesce("shares", F.lit(0.0)) + F.col("group_logs")).alias("score"),
    )


def _common_words(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of at most ``most`` frequent words and log10(count + 1).

    Words are taken down to a count that keeps their number within ``most``.
    """
    bits = F.floor(F.log2("n") * 8).alias("bits")
    least, taken = None, 0
    for row in words.groupBy(bits).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("bits")).collect():
        taken += row["words"]
        if taken > most:
            break
        least = row["least"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0)
    frequent = words.filter(F.col("n") >= least).select("word", "n").toPandas().sort_values("word")
    return frequent["word"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0)


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under the model and a unigram baseline."""
    return scored(documents(spark, folder))
