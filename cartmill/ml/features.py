"""Feature engineering for visits: eight standardised numeric features followed by one-hot encoded categoricals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    expr,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)

from cartmill.datasets import (
    CATEGORICAL_COLUMNS,
    LABEL_CLASSES,
    COLLINEAR_COLUMNS,
    LABEL,
    MODEL_NUMERIC_COLUMNS,
    NO_PURCHASE,
    PURCHASE,
    COLUMNS_BY_ROLE,
    SESSIONS,
)
from cartmill.ml import sparse
from cartmill.operators.cleansing import cast_categoricals
from cartmill.operators.joins import salted_join
from cartmill.operators.numbering import number_duplicates, add_row_numbers
from cartmill.runtime import (
    run_concurrently,
    checkpoint_dataframe,
    create_local_dataframe,
)

ID_COLUMN = "session_id"

# Maximum number of categories to inline in a query as an array literal. Larger vocabularies use a join.
MAX_INLINE_CATEGORIES = 1000
# Maximum number of categories a model ships to every task as a list. Larger vocabularies also use a join.
MAX_CARRIED_CATEGORIES = 100_000


def select_by_role(visits: DataFrame, *roles: str) -> DataFrame:
    """Select the ID and the columns in ``roles``. Lineage columns have no role, so they never become features."""
    return visits.select(
        ID_COLUMN, *[name for role in roles for name in COLUMNS_BY_ROLE[role]]
    )


def drop_collinear(visits: DataFrame) -> DataFrame:
    return visits.drop(*COLLINEAR_COLUMNS)


def filter_labelled(visits: DataFrame) -> DataFrame:
    return visits.filter(col(LABEL).isin(*LABEL_CLASSES))


def encode_label(visits: DataFrame) -> DataFrame:
    """Add a ``label`` column: 1 for a purchase, 0 for no purchase, and null for any other value."""
    return visits.withColumn(
        "label", when(col(LABEL) == PURCHASE, 1).when(col(LABEL) == NO_PURCHASE, 0)
    )


def model_input(visits: DataFrame) -> DataFrame:
    """Select the ID, features and label, dropping collinear and lineage columns and casting categoricals to string."""
    selected_df = cast_categoricals(
        drop_collinear(select_by_role(visits, *COLUMNS_BY_ROLE)), CATEGORICAL_COLUMNS
    )
    return (
        encode_label(selected_df)
        .withColumns({name: col(name).cast("double") for name in MODEL_NUMERIC_COLUMNS})
        .drop(LABEL)
    )


def add_visit_ids(visits: DataFrame) -> DataFrame:
    """Add a deterministic surrogate key to loaded visits by hashing their values. Duplicate rows get distinct IDs."""
    numbered_df = number_duplicates(visits.select(SESSIONS.columns), "copy_no")
    return numbered_df.select(
        xxhash64(to_json(struct("*"))).alias(ID_COLUMN), *SESSIONS.columns
    )


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and population standard deviation. ``StandardScaler`` would use the sample standard deviation."""

    moments: dict[str, tuple[float | None, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] = MODEL_NUMERIC_COLUMNS
    ) -> Scaling:
        """Compute the moments. Constant columns get a scale of 1, and are detected by min == max to avoid rounding error."""
        stats_exprs = [
            f"struct(avg({name}), stddev_pop({name}), min({name}), max({name}))"
            for name in columns
        ]
        return cls(
            {
                name: (min_value, 1.0) if min_value == max_value else (mean, stddev)
                for name, (mean, stddev, min_value, max_value) in zip(
                    columns, df.selectExpr(*stats_exprs).first(), strict=True
                )
            }
        )

    def expression(self, name: str) -> str:
        """Return the SQL that standardises a column. It yields null for null input, or always if the fit saw no values."""
        mean, stddev = self.moments[name]
        return (
            "CAST(NULL AS DOUBLE)"
            if mean is None
            else f"({name} - ({float(mean)!r}D)) / {stddev!r}D"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(self.expression(name)) for name in self.moments}
        )


class Vocabulary:
    """Maps each column's distinct non-null values to zero-based indices (slots), ordered by column, then string value."""

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
        max_listed: int = MAX_INLINE_CATEGORIES,
    ):
        self.columns = columns
        string_values = array(*[col(name).cast("string") for name in columns])
        categories = (
            df.select(posexplode(string_values).alias("column_no", "category"))
            .dropna()
            .distinct()
        )
        head = sorted(categories.take(max_listed + 1))
        if len(head) <= max_listed:
            self.listed = [
                (columns[column_index], category) for column_index, category in head
            ]
            self.size = len(head)
        else:
            self.listed = None
            self.table = add_row_numbers(categories, categories.columns, "number")
            self.size = self.table.count()

    def with_slots(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add a ``<column>_slot`` index for each column. The index is null for null or unseen values."""
        if self.listed is None:
            return _join_vocabulary_slots(df, self.table, self.columns, [id_column])
        return self._listed_slots(df)

    def _listed_slots(self, df: DataFrame) -> DataFrame:
        slot_columns, offset = {}, 0
        for name in self.columns:
            categories = [
                category for column, category in self.listed if column == name
            ]
            position = array_position(
                lit(categories).cast("array<string>"), col(name).cast("string")
            )
            slot_columns[f"{name}_slot"] = (
                nullif(position, lit(0)) + (offset - 1)
            ).cast("int")
            offset += len(categories)
        return df.withColumns(slot_columns)


def _join_vocabulary_slots(
    df: DataFrame,
    vocabulary_df: DataFrame,
    columns: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    for column_index, name in enumerate(columns):
        categories_df = vocabulary_df.filter(col("column_no") == column_index)
        lookup_df = categories_df.select(
            "category", (col("number") - 1).cast("int").alias(f"{name}_slot")
        )
        keyed_df = df.withColumn("category", col(name).cast("string"))
        df = checkpoint_dataframe(
            salted_join(
                keyed_df, lookup_df, ["category"], spread_by, keep_unmatched=True
            ).drop("category")
        )
    return df


def one_hot_encode(visits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each visit's active one-hot indices, along with the vocabulary size."""
    slot_columns = [f"{name}_slot" for name in vocabulary.columns]
    return vocabulary.with_slots(visits, ID_COLUMN).select(
        ID_COLUMN, *slot_columns, lit(vocabulary.size).alias("slot_count")
    )


def explode_features(
    df: DataFrame, id_column: str, scaling: Scaling, vocabulary: Vocabulary
) -> DataFrame:
    """Explode each row into one (``slot``, ``feature``, ``value``) row per numeric feature and active indicator."""
    numeric_exprs = [
        f"struct({slot} AS slot, '{name}' AS feature, coalesce({scaling.expression(name)}, 0D) AS value)"
        for slot, name in enumerate(scaling.moments)
    ]
    indicator_exprs = [
        f"struct({name}_slot + {len(numeric_exprs)} AS slot, {_indicator_name(name)} AS feature, 1D AS value)"
        for name in vocabulary.columns
    ]
    explode_expr = f"inline(array({', '.join(numeric_exprs + indicator_exprs)}))"
    return (
        vocabulary.with_slots(df, id_column)
        .selectExpr(id_column, explode_expr)
        .dropna(subset="slot")
    )


class VocabularyJoinTransformer(
    Transformer, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a sparse ``features`` column from the scaled numerics and a vocabulary table saved with the model."""

    def __init__(self, table: DataFrame):
        super().__init__()
        self.table = table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        offset = len(MODEL_NUMERIC_COLUMNS)
        pairs = [
            (lit(slot), col(f"scaled_{name}"))
            for slot, name in enumerate(MODEL_NUMERIC_COLUMNS)
        ]
        pairs += [
            (col(f"{name}_slot") + offset, lit(1.0)) for name in CATEGORICAL_COLUMNS
        ]
        entry_array = array(
            *(struct(slot.alias("slot"), value.alias("value")) for slot, value in pairs)
        )
        entries = map_from_entries(
            F.filter(entry_array, lambda entry: entry["slot"].isNotNull())
        )
        indexed_df = _join_vocabulary_slots(
            dataset, self.table, CATEGORICAL_COLUMNS, spread_by=dataset.columns
        )
        return indexed_df.select(
            *dataset.columns,
            sparse.to_vector(entries, offset + self.table.count()).alias("features"),
        )

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def load(cls, path: str) -> VocabularyJoinTransformer:
        return cls(SparkSession.active().read.parquet(f"{path}/vocabulary"))


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/vocabulary")


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted pipeline stages that add ``features``, plus their vocabulary. Missing and unseen values encode as zeros."""

    stages: list[Transformer]
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, visits: DataFrame) -> FeatureEncoder:
        scaling, vocabulary = run_concurrently(
            visits.sparkSession,
            [
                lambda: Scaling.fit(visits),
                lambda: Vocabulary(visits, max_listed=MAX_CARRIED_CATEGORIES),
            ],
        )
        scaled_sql = ", ".join(
            f"coalesce({scaling.expression(name)}, 0D) AS scaled_{name}"
            for name in MODEL_NUMERIC_COLUMNS
        )
        if vocabulary.listed is None:
            scaler = SQLTransformer(statement=f"SELECT *, {scaled_sql} FROM __THIS__")
            return cls(
                [scaler, VocabularyJoinTransformer(vocabulary.table)], vocabulary
            )

        input_columns = [f"scaled_{name}" for name in MODEL_NUMERIC_COLUMNS]
        categories_sql = ", ".join(map(_indicator_name, CATEGORICAL_COLUMNS))
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {scaled_sql}, array({categories_sql}) AS categories FROM __THIS__"
            )
        ]
        if indicator_names := [
            f"{column}_{category}" for column, category in vocabulary.listed
        ]:
            stages.append(
                CountVectorizerModel.from_vocabulary(
                    indicator_names, "categories", "indicators"
                )
            )
            input_columns.append("indicators")
        return cls(
            [*stages, VectorAssembler(inputCols=input_columns, outputCol="features")],
            vocabulary,
        )

    @property
    def width(self) -> int:
        return len(MODEL_NUMERIC_COLUMNS) + self.vocabulary.size

    def feature_names(self, spark: SparkSession) -> DataFrame:
        """Return the ``feature`` name for each vector index (``slot``)."""
        local_names = [
            *MODEL_NUMERIC_COLUMNS,
            *(
                f"{column}_{category}"
                for column, category in self.vocabulary.listed or ()
            ),
        ]
        names_df = create_local_dataframe(
            spark, enumerate(local_names), "slot bigint, feature string"
        )
        if self.vocabulary.listed is not None:
            return names_df
        indicator_name = concat_ws(
            "_", lit(list(CATEGORICAL_COLUMNS))[col("column_no")], "category"
        )
        return names_df.union(
            self.vocabulary.table.select(
                col("number") - 1 + len(local_names), indicator_name
            )
        )

    def transform(self, visits: DataFrame) -> DataFrame:
        return (
            PipelineModel(self.stages)
            .transform(visits)
            .select(*visits.columns, "features")
        )


def _indicator_name(column: str) -> str:
    return f"concat('{column}_', CAST({column} AS STRING))"
