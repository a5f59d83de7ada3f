"""The Parquet tables of a data folder, each stored as ``<name>.parquet``, and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PLOT_MEASURES = (
    "elevation",
    "aspect",
    "slope",
    "water_dist",
    "water_rise",
    "road_dist",
    "shade_am",
    "shade_noon",
    "shade_pm",
    "fire_dist",
)
PLOT_FEATURES = (
    *PLOT_MEASURES,
    *(f"wild_{i}" for i in range(4)),
    *(f"soil_{i}" for i in range(40)),
)
N_COVER_TYPES = 7
CONNECTION_MEASURES = tuple(f"f{i}" for i in range(38))

LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"


def is_table_path(path: str) -> bool:
    """Return whether a path points to a Parquet table rather than raw text or XML files."""
    return path.rstrip("/").endswith(".parquet")


@dataclass(frozen=True)
class Table:
    """A table's name within a data folder, and its schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path within a data folder."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a table with this schema from any path."""
        return spark.read.schema(self.schema).parquet(path)


def _columns_ddl(names: tuple[str, ...], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in names)


PAIR_LINES = Table("pair_lines", LINE_SCHEMA)
COVER_LINES = Table("cover_lines", LINE_SCHEMA)
CONNECTION_LINES = Table("connection_lines", LINE_SCHEMA)
PLAY_LINES = Table("play_lines", LINE_SCHEMA)
ARTIST_LINES = Table("artist_lines", LINE_SCHEMA)
ALIAS_LINES = Table("alias_lines", LINE_SCHEMA)
CITATION_FILES = Table(
    "citation_files", "file_id bigint, file_name string, xml_text string"
)
PLAYS = Table(
    "plays",
    "user_id bigint, artist_id bigint, play_count int, reported_at timestamp_ntz",
)
COMPARED_PAIRS = Table(
    "compared_pairs", "id_1 bigint, id_2 bigint, scores array<double>, is_match boolean"
)
COVER_PLOTS = Table(
    "cover_plots",
    f"plot_id bigint, {_columns_ddl(PLOT_FEATURES, 'int')}, cover_type int",
)
NET_CONNECTIONS = Table(
    "net_connections",
    "conn_id bigint, seen_at timestamp_ntz, protocol string, service_name string, end_flag string, "
    f"{_columns_ddl(CONNECTION_MEASURES, 'double')}, traffic_label string",
)
