"""Pipeline stages that turn review text into terms, saved with the model.

A fitted ``PipelineModel`` that contains one saves and loads with MLlib's own
readers and writers and re-applies exactly the same text rules when it scores.
Word lists of a usual size are ordinary parameters of the stage; larger ones
are saved as tables beside it and joined.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame

from spamsift.functions import text as T
from spamsift.operators.text_prep import TextRules, words_for


class ReviewTermsTransformer(Transformer, HasInputCol, HasOutputCol,
                             DefaultParamsReadable, DefaultParamsWritable):
    """Tokenize, drop stop words, normalize and lemmatize a text column.

    All work is done by Spark SQL expressions on the executors.
    """

    stopWords = Param(Params._dummy(), "stopWords", "lower-case stop words",
                      typeConverter=TypeConverters.toListString)
    lemmaForms = Param(Params._dummy(), "lemmaForms", "inflected forms",
                       typeConverter=TypeConverters.toListString)
    lemmaValues = Param(Params._dummy(), "lemmaValues", "lemma of each form",
                        typeConverter=TypeConverters.toListString)
    cleanupPattern = Param(Params._dummy(), "cleanupPattern", "characters deleted from tokens",
                           typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "review", outputCol: str = "terms",
                 stopWords: list[str] | None = None, lemmaForms: list[str] | None = None,
                 lemmaValues: list[str] | None = None,
                 cleanupPattern: str = T.ASCII_CLEANUP_PATTERN):
        super().__init__()
        self._setDefault(inputCol="review", outputCol="terms", stopWords=[], lemmaForms=[],
                         lemmaValues=[], cleanupPattern=T.ASCII_CLEANUP_PATTERN)
        self._set(**self._input_kwargs)

    @classmethod
    def from_rules(cls, stop_words: list[str], lemmas: dict[str, str], input_col: str = "review",
                   output_col: str = "terms", pattern: str = T.ASCII_CLEANUP_PATTERN):
        forms = sorted(lemmas)
        return cls(inputCol=input_col, outputCol=output_col, stopWords=sorted(set(stop_words)),
                   lemmaForms=forms, lemmaValues=[lemmas[f] for f in forms], cleanupPattern=pattern)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lemmas = dict(zip(self.getOrDefault(self.lemmaForms), self.getOrDefault(self.lemmaValues)))
        terms = T.clean_terms(self.getInputCol(), self.getOrDefault(self.stopWords), lemmas,
                              self.getOrDefault(self.cleanupPattern))
        return dataset.withColumn(self.getOutputCol(), terms)


class WordTableTermsTransformer(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """The same preparation with word tables of any size, which stay tables.

    The saved stage holds copies of both tables, so a loaded model depends on
    nothing but its own folder.
    """

    cleanupPattern = Param(Params._dummy(), "cleanupPattern", "characters deleted from tokens",
                           typeConverter=TypeConverters.toString)

    def __init__(self, stop_words: DataFrame | None = None, dictionary: DataFrame | None = None):
        """``stop_words(lang, word)`` of one language and ``dictionary(form, lemma)`` with one lemma per form."""
        super().__init__()
        self._setDefault(inputCol="review", outputCol="terms", cleanupPattern=T.ASCII_CLEANUP_PATTERN)
        self.stop_words = stop_words
        self.dictionary = dictionary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rules = TextRules(None, None, self.stop_words, self.dictionary, self.getOrDefault(self.cleanupPattern))
        return rules.terms_without_key(dataset, self.getInputCol(), self.getOutputCol())

    def write(self) -> MLWriter:
        return _WordTableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _WordTableReader()


class _WordTableWriter(MLWriter):
    def __init__(self, stage: WordTableTermsTransformer):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.stop_words.write.parquet(f"{path}/stop_words")
        self.stage.dictionary.write.parquet(f"{path}/dictionary")


class _WordTableReader(MLReader):
    def load(self, path: str) -> WordTableTermsTransformer:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        read = self.sparkSession.read.parquet
        stage = WordTableTermsTransformer(read(f"{path}/stop_words"), read(f"{path}/dictionary"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


def terms_stage(rules: TextRules, input_col: str = "review", output_col: str = "terms") -> Transformer:
    """The stage that applies ``rules``: with constants if both word tables are small enough, else with joins."""
    if rules.inline:
        return ReviewTermsTransformer.from_rules(rules.stop_words, rules.lemmas, input_col, output_col, rules.pattern)
    stop_words = words_for(rules.stop_set).selectExpr("'en' AS lang", "word")
    stage = WordTableTermsTransformer(stop_words, rules.dictionary.select("form", "lemma"))
    return stage._set(inputCol=input_col, outputCol=output_col, cleanupPattern=rules.pattern)
