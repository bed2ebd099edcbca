"""Declared schemas of the landing tables and readers that apply them.

Reading with a declared schema skips inference (an extra pass over the data)
and pins the types the jobs rely on, whatever the files carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _L, _S = T.IntegerType(), T.LongType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns shared by every fragment: file position, exam year and course.
SHARED = (("line_no", _L), ("nu_ano", _I), ("co_curso", _I))

FRAGMENT_SCHEMAS: dict[str, T.StructType] = {
    "frag_course": _schema(
        *SHARED,
        ("co_ies", _I),
        ("co_categad", _I),
        ("co_orgacad", _I),
        ("co_grupo", _I),
        ("co_modalidade", _I),
        ("co_munic_curso", _I),
        ("co_uf_curso", _I),
        ("co_regiao_curso", _I),
    ),
    "frag_scores": _schema(
        *SHARED,
        ("tp_pres", _I),
        ("tp_pr_ger", _I),
        ("nt_ger", _S),
        ("nt_fg", _S),
        ("nt_ce", _S),
        ("ds_vt_gab_oce", _S),
        ("ds_vt_esc_oce", _S),
    ),
    "frag_profile": _schema(*SHARED, ("tp_sexo", _S)),
    "frag_age": _schema(*SHARED, ("nu_idade", _I)),
}

# Fragment order of the zip: the first one's shared columns win.
FRAGMENT_ORDER = ("frag_course", "frag_scores", "frag_profile", "frag_age")

ITEM_COLUMNS = (
    "co_posicao",
    "sg_area",
    "co_item",
    "tx_gabarito",
    "nu_param_a",
    "nu_param_b",
    "nu_param_c",
    "tx_cor",
    "co_prova",
    "tp_lingua",
    "in_item_adaptado",
    "tx_motivo_aban",
)
EXAM_ITEMS_SCHEMA = _schema(*((c, _S) for c in ITEM_COLUMNS))


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a folder or URI."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table by name from a folder, with its stored schema."""
    return spark.read.parquet(table_path(root, name))


def read_fragment(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing fragment with its declared schema."""
    return spark.read.schema(FRAGMENT_SCHEMAS[name]).parquet(table_path(root, name))


def read_items(spark: SparkSession, root: str) -> DataFrame:
    """Read the item file with every column as text."""
    return spark.read.schema(EXAM_ITEMS_SCHEMA).parquet(table_path(root, "exam_items"))
