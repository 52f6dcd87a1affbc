"""Train a GRU language model on a full corpus and score documents by log-likelihood.

Texts are tokenized on whitespace, with A-Z lowercased and one end token appended per text. The
network vocabulary (see ``gru``) holds the most frequent words. All others map to a single *rare*
token, whose probability is split among them by corpus frequency, giving an open-vocabulary model.

Training uses local SGD. In each phase, network replicas train in parallel on separate partitions of
the corpus, and their weights are then averaged. Training makes a single pass over all tokens.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import materialize, scratch_tables, ship_package
from gridtide.llm.arrays import (
    binary_array,
    offsets_from_lengths,
    from_binary,
    list_array,
    iter_batch_ranges,
    struct_array,
    sums,
)
from gridtide.llm.gru import END, Gru
from gridtide.llm.learning import Adam
from gridtide.llm.runtime import apply_text_udf, to_utf8_bytes
from gridtide.llm.texts import Texts, TokenizedTexts, iter_text_chunks

_RARE_WORD_ID = 1
_FIRST_WORD_ID = 2

_MAX_COMMON_WORD_BYTES = 64
_COUNT_CHUNK_BYTES = 8 << 20
_ENCODE_CHUNK_BYTES = 2 << 20
_SCORE_CHUNK_BYTES = 16 << 20
_TRAIN_CHUNK_TOKENS = 1 << 21
_NUM_WEIGHT_SHARDS = 32


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size and training hyperparameters.

    Counts for up to ``common_words`` words are broadcast, and the rest are looked up with a join. The
    top ``network_words`` common words form the network vocabulary. Each phase uses one replica per
    ``replica_tokens`` tokens, up to ``max_replicas``; beyond that, each replica gets more tokens.
    """

    common_words: int = 1 << 17
    network_words: int = 4096
    n_classes: int = 32
    state_size: int = 16
    window: int = 16
    rate: float = 0.02
    phases: int = 4
    replica_tokens: int = 1 << 19
    max_replicas: int = 4096
    seed: int = 0

    def __post_init__(self):
        if self.network_words + _FIRST_WORD_ID > 1 << 16:
            raise ValueError("the network's token ids must fit in 16 bits")


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``words`` by descending ``counts``, plus training corpus totals that include end tokens."""

    words: pa.Array
    counts: np.ndarray
    n_network_words: int
    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def network_counts(self) -> np.ndarray:
        """Add-one smoothed counts indexed by network token id; *rare* also covers all unseen words."""
        word_counts = self.counts[: self.n_network_words] + 1
        rare_count = (
            self.n_tokens
            + self.n_distinct
            + 1
            - word_counts.sum()
            - self.n_texts
            - (self.n_texts > 0)
        )
        return np.array([self.n_texts + 1, rare_count, *word_counts], np.float64)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the common vocabulary, or -1 if it is missing."""
        return pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()

    def network_ids(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map vocabulary indices to token ids, appending ``END`` to each text; return the ids and new offsets."""
        ids = np.where(
            (indices >= 0) & (indices < self.n_network_words),
            indices + _FIRST_WORD_ID,
            _RARE_WORD_ID,
        )
        return np.insert(ids.astype(np.uint16), offsets[1:], END), offsets + np.arange(
            len(offsets)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary, and a materialized table of every training ``word`` and its ``count``."""

    network: Gru
    vocabulary: Vocabulary
    counts: DataFrame


def fit_language_model(
    documents: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Build the vocabulary and train the model on every token in ``text``, without sampling.

    A null or empty text contributes only its end token, and duplicate rows are not removed. With
    empty input, the model assigns equal probability to the end token and to an unseen word.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(to_utf8_bytes().alias("text"))
    counts = texts.mapInArrow(_count_words, "word binary, count long")
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    vocabulary = _build_vocabulary(counts, settings)
    network = Gru.untrained(
        vocabulary.network_counts,
        settings.n_classes,
        settings.state_size,
        settings.seed,
    )

    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    ids = apply_text_udf(
        spark, partial(_encode, vocabulary_bc), "binary", _ENCODE_CHUNK_BYTES
    )
    n_replicas = min(
        vocabulary.n_tokens // (settings.phases * settings.replica_tokens) + 1,
        settings.max_replicas,
    )
    shuffle_key = F.xxhash64(F.lit(settings.seed), "doc_id", "text")
    with scratch_tables(spark) as materializer:
        encoded = materializer(
            documents.select(ids.alias("ids"), shuffle_key.alias("draw"))
        )
        for phase in range(settings.phases):
            phase_df = encoded.filter(F.pmod("draw", settings.phases) == phase)
            phase_df = (
                phase_df.repartition(n_replicas, "draw")
                .sortWithinPartitions("draw")
                .select("ids")
            )
            network = _train_phase(
                network,
                phase_df,
                settings.window,
                settings.rate * (1 - phase / settings.phases),
            )
    return LanguageModel(network, vocabulary, counts)


def score_likelihood(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``score`` is the model's log10 probability of the full text, with hidden state carried across it.
    ``base_score`` is the same under an add-one unigram model, and ``n_known`` counts the tokens seen in
    training. A null or empty text consists of only its end token. Rows are scored independently,
    regardless of id; other columns are ignored.
    """
    spark = documents.sparkSession
    vocabulary = model.vocabulary
    model_bc = spark.sparkContext.broadcast((model.network, vocabulary))
    schema = (
        "struct<n_tokens:long,n_common:long,n_rare:long,common_logs:double,rare_logs:double,"
        "uncommon:array<binary>,network_score:double>"
    )
    metrics = apply_text_udf(
        spark, partial(_score_texts, model_bc), schema, _SCORE_CHUNK_BYTES
    )
    df = documents.select("doc_id", metrics.alias("figures"))
    df = materialize(
        df.select("doc_id", F.monotonically_increasing_id().alias("row"), "figures.*")
    )

    # Join only on words outside the common vocabulary, so frequent training words cannot skew the join.
    uncommon_stats = (
        df.select("row", F.explode("uncommon").alias("word"))
        .join(model.counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_uncommon"),
            F.sum(F.log10(F.col("count") + 1)).alias("uncommon_logs"),
        )
    )
    df = df.join(uncommon_stats, "row", "left").fillna(
        {"n_uncommon": 0, "uncommon_logs": 0.0}
    )
    n_tokens = F.col("n_tokens")
    uncommon_logs = F.col("uncommon_logs")
    total_count = vocabulary.n_tokens + vocabulary.n_distinct + 1
    rare_count = vocabulary.network_counts[_RARE_WORD_ID]
    score = (
        F.col("network_score")
        + F.col("rare_logs")
        + uncommon_logs
        - F.col("n_rare") * math.log10(rare_count)
    )
    return df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.col("n_uncommon")).alias("n_known"),
        (
            F.col("common_logs") + uncommon_logs - n_tokens * math.log10(total_count)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, using the empty word to represent the end token."""
    for batch in batches:
        yield pa.record_batch({"word": [b""], "count": [len(batch)]})
        for texts in iter_text_chunks(batch["text"], _COUNT_CHUNK_BYTES):
            counts = pa.chunked_array(
                [TokenizedTexts(chunk).values() for chunk in texts.split()]
            ).value_counts()
            yield pa.record_batch(
                {"word": counts.field("values"), "count": counts.field("counts")}
            )


def _build_vocabulary(counts: DataFrame, settings: LanguageModelSettings) -> Vocabulary:
    """Collect corpus totals and the most frequent words, using a histogram to choose the frequency cutoff."""
    counts = counts.withColumn("level", F.floor(8 * F.log2("count")))
    is_eligible = F.length("word").between(1, _MAX_COMMON_WORD_BYTES)
    histogram = counts.groupBy("level").agg(
        F.count("*").alias("n_distinct"),
        F.sum("count").alias("n_tokens"),
        F.count_if(is_eligible).alias("n_eligible"),
        F.sum(F.when(F.length("word") == 0, F.col("count")).otherwise(0)).alias(
            "n_texts"
        ),
    )
    histogram = histogram.toArrow().sort_by([("level", "descending")])
    top_levels = histogram["level"].filter(
        np.cumsum(histogram["n_eligible"].to_numpy()) <= settings.common_words
    )
    top_words = counts.filter(
        is_eligible & F.col("level").isin(top_levels.to_pylist())
    ).select("word", "count")
    top_words = top_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    totals = {
        name: int(histogram[name].to_numpy().sum())
        for name in ("n_texts", "n_tokens", "n_distinct")
    }
    n_network_words = min(len(top_words), settings.network_words)
    return Vocabulary(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        n_network_words,
        **totals
    )


def _encode(shared: Broadcast, texts: Texts) -> pa.BinaryArray:
    vocabulary = shared.value
    words = TokenizedTexts(texts)
    vocab_indices = pc.index_in(
        words.values(), value_set=vocabulary.words[: vocabulary.n_network_words]
    )
    return binary_array(
        *vocabulary.network_ids(vocab_indices.fill_null(-1).to_numpy(), words.bounds)
    )


def _train_phase(
    network: Gru, texts: DataFrame, window: int, learning_rate: float
) -> Gru:
    """Train one replica per partition, then take a token-weighted average of each weight shard on the executors."""
    network_bc = texts.sparkSession.sparkContext.broadcast(network)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = copy.deepcopy(network_bc.value)
        n_tokens = 0
        optimizer = Adam(replica.weights)
        for batch in batches:
            ids, offsets = from_binary(batch["ids"], np.uint16)
            n_tokens += len(ids)
            for start, stop in iter_batch_ranges(offsets, _TRAIN_CHUNK_TOKENS):
                replica.train(
                    ids[offsets[start] : offsets[stop]],
                    optimizer,
                    window,
                    learning_rate,
                )
        if n_tokens:
            flat_weights = np.concatenate(
                [values.ravel() for values in replica.weights.values()]
            )
            shards = binary_array(
                flat_weights,
                np.arange(_NUM_WEIGHT_SHARDS + 1)
                * len(flat_weights)
                // _NUM_WEIGHT_SHARDS,
            )
            yield pa.record_batch(
                {
                    "part": range(len(shards)),
                    "n_tokens": [n_tokens] * len(shards),
                    "weights": shards,
                }
            )

    def average_shard(replicas: pa.Table) -> pa.Table:
        weights = from_binary(replicas["weights"], np.float32)[0].reshape(
            len(replicas), -1
        )
        fractions = (
            replicas["n_tokens"].to_numpy() / pc.sum(replicas["n_tokens"]).as_py()
        )
        return pa.table(
            {
                "part": replicas["part"][:1],
                "weights": [(fractions.astype(np.float32) @ weights).tobytes()],
            }
        )

    replicas = texts.mapInArrow(
        train_replica, "part long, n_tokens long, weights binary"
    )
    shards = sorted(
        replicas.groupBy("part")
        .applyInArrow(average_shard, "part long, weights binary")
        .collect()
    )
    network_bc.destroy()
    if not shards:
        return network
    flat_weights = np.frombuffer(
        b"".join(shard.weights for shard in shards), np.float32
    )
    tensors = np.split(
        flat_weights,
        offsets_from_lengths([values.size for values in network.weights.values()])[
            1:-1
        ],
    )
    weights = {
        name: tensor.reshape(values.shape)
        for tensor, (name, values) in zip(tensors, network.weights.items())
    }
    return Gru(weights, network.class_bounds)


def _score_texts(shared: Broadcast, texts: Texts) -> pa.StructArray:
    """Return each text's partial scores from the broadcast model, and its words outside the common vocabulary."""
    network, vocabulary = shared.value
    vocab_log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    all_ids, chunk_metrics = [], []
    for chunk in texts.split(_ENCODE_CHUNK_BYTES):
        words = TokenizedTexts(chunk)
        word_values = words.values()
        vocab_indices = vocabulary.look_up(word_values)
        ids, offsets = vocabulary.network_ids(vocab_indices, words.bounds)
        log_counts = vocab_log_counts[vocab_indices]
        uncommon_positions = np.flatnonzero(vocab_indices < 0)
        uncommon_offsets = np.searchsorted(uncommon_positions, words.bounds)
        all_ids.append(ids)
        chunk_metrics.append(
            struct_array(
                n_tokens=np.diff(offsets),
                n_common=np.diff(words.bounds - uncommon_offsets)
                + (vocabulary.n_texts > 0),
                n_rare=np.diff(
                    np.searchsorted(np.flatnonzero(ids == _RARE_WORD_ID), offsets)
                ),
                common_logs=sums(log_counts, words.bounds)
                + math.log10(vocabulary.n_texts + 1),
                rare_logs=sums(
                    log_counts * (vocab_indices >= vocabulary.n_network_words),
                    words.bounds,
                ),
                uncommon=list_array(
                    word_values.take(uncommon_positions), uncommon_offsets
                ),
            )
        )
    metrics = pa.RecordBatch.from_struct_array(pa.concat_arrays(chunk_metrics))
    log_probs = network.log_likelihoods(
        np.concatenate(all_ids), offsets_from_lengths(metrics["n_tokens"].to_numpy())
    )
    return metrics.append_column(
        "network_score", pa.array(log_probs / math.log(10))
    ).to_struct_array()
