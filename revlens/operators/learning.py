"""Learned sentiment: a text classifier trained on star ratings, and lexicon valences fitted to them.

Both are MLlib jobs: features are built with DataFrame operations and the
models are fitted with distributed optimisers; nothing is collected except the
model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import rating_band
from revlens.functions.scoring import add_scores, normalise_token
from revlens.functions.text import clean_text
from revlens.schemas import LABELS

SEED = 42
HASH_FEATURES = 1 << 16


def training_rows(stored: DataFrame) -> DataFrame:
    """Stored reviews with text, labelled by their rating band."""
    return stored.where(F.col("review_text").isNotNull()).select(
        clean_text(F.col("review_text")).alias("text"), rating_band(F.col("rating")).alias("target")) \
        .where(F.col("target").isNotNull())


def with_lexicon_features(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The lexicon's compound score and its label as features next to the words."""
    scored = add_scores(rows, "text", lexicon, "lex_score")
    return scored.withColumn("lex_pos", (F.col("lex_score") >= 0.05).cast("double")) \
        .withColumn("lex_neg", (F.col("lex_score") <= -0.05).cast("double"))


def classifier_pipeline(max_iter: int = 20, reg: float = 0.001) -> Pipeline:
    """Hashed TF-IDF words plus lexicon features, multinomial logistic regression."""
    labels = StringIndexerModel.from_labels(list(LABELS), inputCol="target", outputCol="label",
                                            handleInvalid="skip")
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s.,!?]+", minTokenLength=1)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    assemble = VectorAssembler(inputCols=["tfidf", "lex_score", "lex_pos", "lex_neg"], outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[labels, tok, tf, idf, assemble, lr])


def fit_classifier(stored: DataFrame, lexicon: DataFrame) -> PipelineModel:
    """Fit on the stored reviews.

    Texts are scored, split and counted once; what is persisted for the passes of the
    fit are the word counts and lexicon features, not the texts.
    """
    rows = training_rows(stored).withColumn("_row", F.monotonically_increasing_id()).select("_row", "text", "target")
    stages = classifier_pipeline().getStages()
    fixed, fitted = stages[:3], stages[3:]  # label, words and their counts need no fit
    counted = PipelineModel(fixed).transform(with_lexicon_features(rows, lexicon))
    train = counted.select("label", "tf", "lex_score", "lex_pos", "lex_neg").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel(fixed + Pipeline(stages=fitted).fit(train).stages)
    finally:
        train.unpersist()


def predict_labels(model: PipelineModel, rows: DataFrame, lexicon: DataFrame, id_col: str = "review_id",
                   text_col: str = "review_text") -> DataFrame:
    """review_id, predicted_label and the probability of that label."""
    feats = rows.select(id_col, clean_text(F.col(text_col)).alias("text"), F.lit("Neutro").alias("target"))
    pred = model.transform(with_lexicon_features(feats, lexicon))
    probs = vector_to_array(F.col("probability"))
    label_of = F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("prediction").cast("int") + 1)
    return pred.select(id_col, label_of.alias("predicted_label"),
                       F.element_at(probs, F.col("prediction").cast("int") + 1).alias("probability"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# --- lexicon valences fitted to ratings -------------------------------------------------

TARGET_CLIP = 0.9          # compound targets are clipped to +-0.9 before inverting the normalisation
ALPHA = 15.0               # compound normalisation constant
RIDGE = 0.5                # pull towards the current valences
VALENCE_LIMIT = 4.0


def target_sum(rating) -> F.Column:
    """The valence sum whose compound score equals the rating mapped to [-0.9, 0.9]."""
    c = F.greatest(F.least((rating.cast("double") - F.lit(3.0)) / F.lit(2.0), F.lit(TARGET_CLIP)),
                   F.lit(-TARGET_CLIP))
    return c * F.sqrt(F.lit(ALPHA)) / F.sqrt(F.lit(1.0) - c * c)


def learn_lexicon_weights(stored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Ridge fit of word valences towards ratings, centred on the current valences.

    Per review the features are the counts of each lexicon word in its cleaned
    text; the target is the valence sum that would give the rating's compound
    score. The fit solves for corrections to the current valences, so words the
    reviews barely use keep their value. Returns token, kind, old and new
    valence and the number of reviews using the word.
    """
    words = lexicon.where((F.col("kind") == "word") & F.col("token").isNotNull()) \
        .select("token", F.coalesce(F.col("valence").cast("double"), F.lit(0.0)).alias("v0"))
    size = words.count()
    vocab = words.agg(F.sort_array(F.collect_list("token")).alias("a")).scalar()
    docs = stored.where(F.col("rating").between(1, 5)).select(
        "review_id", target_sum(F.col("rating")).alias("y"),
        F.explode(F.split(clean_text(F.col("review_text")), " ")).alias("tok"))
    hits = docs.select("review_id", "y", normalise_token(F.col("tok")).alias("token")).join(words, "token")
    per_word = hits.groupBy("review_id", "y", "token").agg(F.count(F.lit(1)).alias("cnt"), F.first("v0").alias("v0"))
    per_word = per_word.withColumn("idx", F.array_position(vocab, F.col("token")).cast("int") - 1)
    rows = per_word.groupBy("review_id", "y").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", F.col("cnt").cast("double")))).alias("m"),
        F.sum(F.col("cnt") * F.col("v0")).alias("base"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(0.0)))
    data = rows.select(array_to_vector(dense).alias("features"), (F.col("y") - F.col("base")).alias("label")) \
        .where(F.col("label").isNotNull() & ~F.isnan("label"))
    lr = LinearRegression(regParam=RIDGE, elasticNetParam=0.0, fitIntercept=False, standardization=False,
                          maxIter=50)
    coef = lr.fit(data).coefficients.toArray().tolist()
    spark = stored.sparkSession
    deltas = spark.createDataFrame(list(enumerate(float(c) for c in coef)), "idx int, delta double")
    support = hits.groupBy("token").agg(F.countDistinct("review_id").alias("reviews"))
    indexed = words.withColumn("idx", F.array_position(vocab, F.col("token")).cast("int") - 1)
    fitted = indexed.join(deltas, "idx").join(support, "token", "left")
    new = F.greatest(F.least(F.col("v0") + F.col("delta"), F.lit(VALENCE_LIMIT)), F.lit(-VALENCE_LIMIT))
    return fitted.select("token", F.lit("word").alias("kind"), F.col("v0").alias("old_valence"),
                         F.round(new, 3).alias("new_valence"),
                         F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"))
