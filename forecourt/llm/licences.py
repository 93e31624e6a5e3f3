"""Detect licence notices with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over sparse word unigrams and bigrams classifies each paragraph as a licence
family or as `unknown`, a class trained on hard negatives and on paragraphs sampled from the corpus itself.
The temperature and the offset of the unknown class are calibrated on held-out examples. A prediction is
confirmed only if the paragraph also contains most of the n-grams in one of the predicted family's templates.
"""

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.binding import let
from forecourt.llm.licence_texts import (
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    LICENCE_NAMES,
    STOP_WORDS,
    LICENCE_EXCERPTS,
)
from forecourt.operators.lookup import lookup
from forecourt.storage.scratch import materialize

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *LICENCE_NAMES)

# A line break ends a paragraph unless the next line starts in lower case, which indicates wrapped text.
PARAGRAPH_BREAK_PATTERN = r"\n(?![ \t#*/;>-]*+\p{Ll})"
# Minimum fraction of a template's n-grams that a paragraph must contain to confirm a prediction.
MIN_TEMPLATE_OVERLAP = 0.8

TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def _typed_literal(value: object, ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _create_labelled_df(
    spark: SparkSession, labelled_texts: list[tuple[str, str]]
) -> DataFrame:
    rows = [
        {"label": CLASSES.index(family), "paragraph": text}
        for family, text in labelled_texts
    ]
    rows_literal = _typed_literal(rows, "array<struct<label:int,paragraph:string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def _tokenize(text_col: str) -> Column:
    normalized = F.replace(F.lower(text_col), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\d]+"), 0)


def _extract_n_grams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams of `words`, which should already have stop words removed."""
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_union(words, F.array_compact(bigrams))


def _with_words(paragraphs: DataFrame) -> DataFrame:
    return paragraphs.withColumn(
        "words", F.filter(_tokenize("paragraph"), lambda word: ~word.isin(*STOP_WORDS))
    )


def _featurize(paragraphs: DataFrame) -> DataFrame:
    return _with_words(paragraphs).select(
        "label", let(F.col("words"), _extract_n_grams).alias("n_grams")
    )


def _max_template_overlap(templates: Column, n_grams: Column) -> Column:
    def compute_overlaps(paragraph_n_grams: Column) -> Column:
        return F.transform(
            templates,
            lambda template: F.size(F.array_intersect(template, paragraph_n_grams))
            / F.size(template),
        )

    return F.array_max(let(n_grams, compute_overlaps))


def _split_paragraphs(documents: DataFrame, *keys: Column | str) -> DataFrame:
    return documents.select(
        *keys,
        F.posexplode(F.split("text", PARAGRAPH_BREAK_PATTERN)).alias(
            "position", "paragraph"
        )
    )


def _softmax(logits: Column) -> Column:
    return F.transform(
        logits,
        lambda logit: 1
        / F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - logit)),
    )


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class offset that minimise log loss on the held-out `logits`."""
    grid = held_out.withColumn("temperature", F.explode(F.lit(list(TEMPERATURES))))
    grid = grid.withColumn("offset", F.explode(F.lit(list(UNKNOWN_OFFSETS))))
    grid = grid.withColumn(
        "logits",
        F.expr(
            "transform(logits, (x, at) -> (x + IF(at = 0, offset, 0)) / temperature)"
        ),
    )
    loss = -F.sum(F.log(_softmax(F.col("logits"))[F.col("label")]))
    losses = grid.groupBy("temperature", "offset").agg(loss.alias("loss"))
    best = losses.orderBy("loss", "temperature", "offset").first()
    return best.temperature, best.offset


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier with calibrated weights per n-gram and class, and each class's templates as n-grams.

    The model size depends only on the known notices used for training, not on the size of the corpus.
    """

    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: list[list[list[str]]]

    @classmethod
    def fit(cls, documents: DataFrame, max_paragraphs: int = 2000) -> "LicenceModel":
        """Train on the known notices plus one sampled paragraph from each of up to `max_paragraphs` documents.

        Sampled paragraphs that match a template are excluded, and the rest are labelled as unknown.
        """
        spark = documents.sparkSession
        excerpts = [
            (family, text)
            for family, texts in LICENCE_EXCERPTS.items()
            for text in texts
        ]
        names = [
            (family, name) for family, texts in LICENCE_NAMES.items() for name in texts
        ]
        labelled_texts = [
            (family, template.format(name))
            for family, name in names
            for template in NOTICE_TEMPLATES
        ]
        labelled_texts += (
            excerpts + [(UNKNOWN, text) for text in HARD_NEGATIVES]
        ) * len(NOTICE_TEMPLATES)
        labelled_examples = _featurize(_create_labelled_df(spark, labelled_texts))
        vocabulary = sorted(
            {n_gram for row in labelled_examples.collect() for n_gram in row.n_grams}
        )
        templates = _featurize(_create_labelled_df(spark, names + excerpts)).collect()

        sample_hash = F.xxhash64("doc_id")
        sampled_ids = (
            documents.select("doc_id").orderBy(sample_hash).limit(max_paragraphs)
        )
        paragraphs = _split_paragraphs(
            documents.join(F.broadcast(sampled_ids), "doc_id", "semi"), "doc_id"
        )
        sampled_paragraphs = paragraphs.groupBy("doc_id").agg(
            F.min_by("paragraph", F.xxhash64(sample_hash, "paragraph"))
        )
        negatives = _featurize(
            sampled_paragraphs.toDF("doc_id", "paragraph").withColumn("label", F.lit(0))
        )
        all_templates = _typed_literal(
            [row.n_grams for row in templates], "array<array<string>>"
        )
        negatives = negatives.withColumn(
            "n_grams",
            F.array_intersect("n_grams", _typed_literal(vocabulary, "array<string>")),
        )
        negatives = negatives.filter(
            _max_template_overlap(all_templates, F.col("n_grams"))
            < MIN_TEMPLATE_OVERLAP
        )

        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "n_grams", "features", binary=True
        )
        examples = (
            labelled_examples.union(negatives)
            .repartition(1)
            .sortWithinPartitions("label", "n_grams")
        )
        examples = materialize(
            vectorizer.transform(examples).withColumn(
                "fold", F.monotonically_increasing_id() % 5
            )
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, standardization=False, maxIter=40
        )
        model = estimator.fit(examples.filter("fold > 0"))
        held_out = model.transform(examples.filter("fold = 0"))
        temperature, offset = _fit_calibration(
            held_out.select("label", vector_to_array("rawPrediction").alias("logits"))
        )

        intercepts = model.interceptVector.toArray() + [
            offset * (name == UNKNOWN) for name in CLASSES
        ]
        return cls(
            dict(
                zip(
                    vocabulary,
                    (model.coefficientMatrix.toArray().T / temperature).tolist(),
                )
            ),
            (intercepts / temperature).tolist(),
            [
                [row.n_grams for row in templates if row.label == label]
                for label in range(len(CLASSES))
            ],
        )

    def notices(self, documents: DataFrame) -> DataFrame:
        """Return one row for each paragraph whose predicted class is a licence family.

        The columns are `doc_id`, `text_key` (a hash that distinguishes texts with the same id), `paragraph`
        (zero-based index), `family`, `probability`, `template_share` and `confirmed`. Every paragraph is scanned,
        but only in-vocabulary n-grams are shuffled. A paragraph with none would be scored on the intercepts
        alone, so it is treated as unknown.
        """
        keys = ["doc_id", "text_key", "position"]
        paragraphs = _with_words(
            _split_paragraphs(documents, "doc_id", F.xxhash64("text").alias("text_key"))
        )
        words = paragraphs.select(
            *keys, "words", F.posexplode_outer("words").alias("at", "word")
        )
        words = words.filter(
            F.col("word").isin([n_gram for n_gram in self.weights if " " not in n_gram])
        )
        n_grams = words.selectExpr(
            *keys, "explode(array(word, word || ' ' || get(words, at + 1))) AS n_gram"
        )
        weight_entries = F.explode(
            _typed_literal(self.weights, "map<string,array<double>>")
        ).alias("n_gram", "weights")
        weights = F.broadcast(documents.sparkSession.range(1).select(weight_entries))
        matched_n_grams = (
            n_grams.join(weights, "n_gram", "semi")
            .repartition(*keys)
            .distinct()
            .join(weights, "n_gram")
        )

        logits = F.array(
            *(
                F.sum(F.col("weights")[i]) + intercept
                for i, intercept in enumerate(self.intercepts)
            )
        )
        scored = matched_n_grams.groupBy(*keys).agg(
            logits.alias("logits"), F.collect_list("n_gram").alias("n_grams")
        )
        label = F.expr("int(array_position(logits, array_max(logits))) - 1")
        templates = _typed_literal(self.templates, "array<array<array<string>>>")[label]
        predictions = scored.filter(label > 0).select(
            "doc_id",
            "text_key",
            F.col("position").alias("paragraph"),
            F.lit(list(CLASSES))[label].alias("family"),
            F.round(_softmax(F.col("logits"))[label], 6).alias("probability"),
            _max_template_overlap(templates, F.col("n_grams")).alias("template_share"),
        )
        return predictions.withColumn(
            "confirmed", F.col("template_share") >= MIN_TEMPLATE_OVERLAP
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return each input row's `doc_id`, confirmed `licences` sorted by name, and `notices` in paragraph order.

        Reads `doc_id` and the full `text`, and ignores other columns. A null or empty text has no notices.
        Rows with a duplicate or null id each get the result for their own text. Ties between classes are broken
        by their order in CLASSES. Empty input produces empty output.
        """
        notices = self.notices(documents)
        notices_by_document = notices.groupBy("doc_id", "text_key").agg(
            F.array_sort(
                F.collect_set(F.when(F.col("confirmed"), F.col("family")))
            ).alias("licences"),
            F.array_sort(F.collect_list(F.struct(*notices.columns[2:]))).alias(
                "notices"
            ),
        )
        document_keys = documents.select("doc_id", F.xxhash64("text").alias("text_key"))
        array_columns = (
            F.coalesce(name, F.array()).alias(name) for name in ("licences", "notices")
        )
        return lookup(
            document_keys, notices_by_document, ["doc_id", "text_key"], nulls_match=True
        ).select("doc_id", *array_columns)
