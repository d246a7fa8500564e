"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Labelled documents are split into folds. Each fold's features use out-of-fold lexicon weights, so the
trees learn how well the learnt lexicon generalises to unseen text. One fold is held out from tree
training for calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import MAX_BATCH_BYTES, split_batches, dictionary_encode_words
from lanewise.llm.expressions import text_or_empty
from lanewise.llm.steps import checkpoint_and_free_shuffle
from lanewise.llm.toxicity_features import FEATURES, dense_features, normalise_words
from lanewise.sources.storage import released_stashes

NUM_FOLDS = 4
CALIBRATION_FOLD = 0
MAX_LABELS = 100_000
MAX_TERMS = 20_000
MAX_TERM_LENGTH = 40

# The z-score for the Wilson lower bound on a term's toxic document rate, which is used as its weight.
_WILSON_Z = 2.0
# Weight of the uncalibrated score in the result. It breaks ties between documents on the same isotonic step.
_TIE_BREAK = 0.001


def _count_terms(batches):
    """Yield document counts as (term, fold, documents, toxic), pre-aggregated per batch."""
    for batch in split_batches(batches, 2 * MAX_BATCH_BYTES):
        vocabulary, word_ids, offsets = dictionary_encode_words(batch["text"])
        terms = normalise_words(vocabulary)[0].dictionary_encode()
        text_idx = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        occurrences = pa.table({"term": terms.indices.take(word_ids), "text": text_idx})
        term_idx, row_idx = (
            occurrences.group_by(["term", "text"], use_threads=False)
            .aggregate([])
            .columns
        )
        labelled = pa.table(
            {
                "term": term_idx,
                "fold": batch["fold"].take(row_idx),
                "label": batch["label"].take(row_idx),
            }
        )
        groups = labelled.group_by(["term", "fold"], use_threads=False)
        counts = groups.aggregate([("label", "count"), ("label", "sum")])
        columns = [
            terms.dictionary.take(counts["term"]),
            counts["fold"],
            counts["label_count"],
            counts["label_sum"],
        ]
        yield from pa.table(
            columns, ["term", "fold", "documents", "toxic"]
        ).to_batches()


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    adjusted_std = F.sqrt(
        F.try_divide(successes * (trials - successes), trials) + _WILSON_Z**2 / 4
    )
    return (successes + _WILSON_Z**2 / 2 - _WILSON_Z * adjusted_std) / (
        trials + _WILSON_Z**2
    )


def _learn_lexicon(examples: DataFrame, base_rate: float) -> pa.Table:
    """Learn up to MAX_TERMS (term, weights) rows: one out-of-fold weight per fold, then one from all folds.

    A weight is a lower bound on the toxic rate of the documents containing the term. It is 0 unless
    the corresponding odds exceed three times the base rate's odds.
    """

    def compute_weight(held_out_fold: int) -> Column:
        is_train = F.col("fold") != held_out_fold
        bound = _wilson_lower_bound(
            F.sum(F.when(is_train, F.col("toxic"))),
            F.sum(F.when(is_train, F.col("documents"))),
        )
        return F.when(bound > 3 * base_rate / (1 + 2 * base_rate), bound).otherwise(0.0)

    counts = examples.mapInArrow(
        _count_terms, "term string, fold int, documents long, toxic long"
    )
    counts = counts.filter(F.length("term").between(1, MAX_TERM_LENGTH))
    term_weights = counts.groupBy("term").agg(
        F.array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights")
    )
    max_weight = F.array_max("weights")
    return (
        term_weights.filter(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _with_features(df: DataFrame, lexicon: pa.Table) -> DataFrame:
    """Replace `text` with a `features` vector, using the lexicon weights selected by each row's `fold`."""
    terms = lexicon["term"].combine_chunks()
    weights = (
        lexicon["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )

    def extract_features(batches):
        for batch in split_batches(batches, 2 * MAX_BATCH_BYTES):
            matrix = dense_features(
                batch["text"], terms, weights, batch["fold"].to_numpy()
            )
            features = pa.ListArray.from_arrays(
                np.arange(0, matrix.size + 1, len(FEATURES)), matrix.ravel()
            )
            yield batch.drop_columns("text").append_column("features", features)

    schema = (
        df.drop("text").withColumn("features", F.lit(None).cast("array<double>")).schema
    )
    return df.mapInArrow(extract_features, schema).withColumn(
        "features", array_to_vector("features")
    )


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).select(
        *features_df.columns, vector_to_array("probability")[1].alias("raw")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by `train`. Without trees, it predicts the base rate for every text."""

    base_rate: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and `score`, the probability that the whole text is toxic, for each (doc_id, text) row.

        The score depends only on the text, with null treated as empty. Rows with a null id and duplicate
        rows are all scored. Empty input produces empty output. No shuffle is required.
        """
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        texts = docs.select(
            "doc_id", text_or_empty().alias("text"), F.lit(NUM_FOLDS).alias("fold")
        )
        scored = _with_raw_score(_with_features(texts, self.lexicon), self.trees)
        if self.calibration is None:
            return scored.select("doc_id", F.col("raw").alias("score"))
        score = (1 - _TIE_BREAK) * F.col("prediction") + _TIE_BREAK * F.col("raw")
        return self.calibration.transform(scored).select("doc_id", score.alias("score"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    trees: int = 25,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents (doc_id, text) that have a match in `labels` (doc_id, toxic).

    At most `max_labels` labels are sampled by doc_id hash, which bounds the size of the broadcast and of the
    training set. Null labels and ids are ignored, and a document with conflicting labels counts as toxic.
    The trees are skipped unless the training folds contain both classes; so is calibration unless its fold does.
    """
    labels_by_doc = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = labels_by_doc.agg((F.max("toxic") > 0).cast("int").alias("label"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    fold = F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).cast("int")
    is_holdout = F.col("fold") == CALIBRATION_FOLD
    with released_stashes(docs.sparkSession):
        examples = docs.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sample), "doc_id"
        )
        examples = checkpoint_and_free_shuffle(
            examples.withColumn("fold", fold), "examples"
        )
        rates = examples.agg(
            *(
                F.avg(F.when(mask, F.col("label")))
                for mask in (F.lit(True), ~is_holdout, is_holdout)
            )
        )
        base_rate, train_rate, calibration_rate = (
            rate or 0.0 for rate in rates.first()
        )
        if not 0 < train_rate < 1:
            return ToxicityModel(base_rate)
        lexicon = _learn_lexicon(examples, base_rate)
        # Boosting makes many passes over only a few megabytes. One sorted partition keeps it fast and deterministic.
        features_df = (
            checkpoint_and_free_shuffle(_with_features(examples, lexicon), "features")
            .coalesce(1)
            .sortWithinPartitions("doc_id")
        )
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.3,
            maxBins=64,
            minInstancesPerNode=3,
            seed=0,
        )
        gbt_model = gbt.fit(features_df.filter(~is_holdout))
        if not 0 < calibration_rate < 1:
            return ToxicityModel(base_rate, lexicon, gbt_model)
        calibration = IsotonicRegression(featuresCol="raw").fit(
            _with_raw_score(features_df.filter(is_holdout), gbt_model)
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, calibration)
