"""Schema definitions for all inputs."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from visitprint.errors import InputError

ROW_ORDER = "row_order"
COMPONENTS = tuple(f"component{index}" for index in range(10))


@dataclass(frozen=True)
class InputSchema:
    """Column names with their SQL types. Every column that is not `optional` is required."""

    types: Mapping[str, str]
    optional: Collection[str] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    def check(self, columns: Collection[str], source: str) -> None:
        if missing_columns := [name for name in self.required if name not in columns]:
            raise InputError(
                f"{source} lacks the required columns: {', '.join(missing_columns)}"
            )

    def conform(self, df: DataFrame, source: str) -> DataFrame:
        """Select the declared columns and cast them to their types. Join keys become strings, so their types match."""
        columns = df.columns
        self.check(columns, source)
        return df.selectExpr(
            *(
                f"try_cast({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.types.items()
                if name in columns
            )
        )


REQUEST_COLUMNS = ("user_id", "request_ts", "referer", "geo_id", "user_agent")

REQUESTS_SCHEMA = InputSchema(dict.fromkeys(REQUEST_COLUMNS, "string"))
LABELS_SCHEMA = InputSchema({ROW_ORDER: "bigint", "user_id": "string", "target": "int"})
TEST_USERS_SCHEMA = InputSchema({ROW_ORDER: "bigint", "user_id": "string"})
VECTORS_SCHEMA = InputSchema(
    {"referer": "string", **dict.fromkeys(COMPONENTS, "double")}, optional=COMPONENTS
)
GEO_SCHEMA = InputSchema(
    {
        "geo_id": "string",
        "country_id": "string",
        "region_id": "string",
        "timezone": "string",
    }
)
DELIVERIES_SCHEMA = InputSchema(
    {"file_id": "bigint", "delivered_at": "timestamp_ntz", "file_text": "string"}
)

JOB_INPUT_SCHEMAS = {
    "train_log": REQUESTS_SCHEMA,
    "train_labels": LABELS_SCHEMA,
    "test_log": REQUESTS_SCHEMA,
    "test_users": TEST_USERS_SCHEMA,
    "referer_vectors": VECTORS_SCHEMA,
    "geo_info": GEO_SCHEMA,
}


def select_components(df: DataFrame) -> list[str]:
    """Return the page-vector columns present in `df`, in order. Any subset of the ten is allowed."""
    columns = df.columns
    return [name for name in COMPONENTS if name in columns]
