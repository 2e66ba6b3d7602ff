"""An HTML table sink that is rendered, sorted and written by the executors."""

from collections.abc import Callable, Iterable, Sequence
from html import escape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from stayvalue.functions.text import HTML_ENTITIES, escape_html
from stayvalue.sources.published import PublishedOutput


def _cell_text(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if field.dataType == DoubleType():
        # Adding zero normalizes -0.0 to 0.0.
        return F.when(value.isNotNull(), F.format_string("%.2f", value + 0.0))
    return escape_html(value.cast("string"))


def html_row(fields: Iterable[StructField]) -> Column:
    """Render the given columns as a ``<tr>``. Text is escaped, doubles get two decimals and nulls are empty cells."""
    cells = [F.coalesce(_cell_text(field), F.lit("")) for field in fields]
    return F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )


def html_writer(
    df: DataFrame, headings: Iterable[str], order_by: Sequence[Column | str]
) -> Callable[[str], None]:
    """Return a function that writes the ``html`` column of ``df`` to a new directory.

    Rows are globally sorted, so the UTF-8 part files form one table when concatenated in name order.
    """
    header_cells = "".join(
        f"<th>{escape(heading, quote=False)}</th>" for heading in headings
    )
    header_footer_df = df.sparkSession.sql(
        "SELECT 0 AS _section, :opening AS html UNION ALL SELECT 2, :closing",
        args={
            "opening": f"<table>\n<thead><tr>{header_cells}</tr></thead>\n<tbody>",
            "closing": "</tbody>\n</table>",
        },
    )
    page_df = df.withColumn("_section", F.lit(1)).unionByName(
        header_footer_df, allowMissingColumns=True
    )
    return page_df.orderBy("_section", *order_by).select("html").write.text


def write_html_table(
    df: DataFrame, path: str, headings: Iterable[str], order_by: Sequence[Column | str]
) -> str:
    """Overwrite the table in the directory ``path`` with the ``html`` column of ``df`` and return that path."""
    return PublishedOutput(df.sparkSession, path).publish(
        html_writer(df, headings, order_by)
    )


def scan_html_table(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> DataFrame:
    """Read an HTML table written by this module and return its cells as unescaped strings."""
    rows_df = spark.read.text(path, lineSep="</tr>").filter("contains(value, '<td>')")

    def unescape_html(text: Column) -> Column:
        for character, entity in reversed(HTML_ENTITIES.items()):
            text = F.replace(text, F.lit(entity), F.lit(character))
        return text

    cells_df = rows_df.select(
        F.regexp_extract_all("value", F.lit("<td>([^<]*)</td>")).alias("cells")
    )
    return cells_df.select(
        *(
            unescape_html(F.get("cells", index)).alias(name)
            for index, name in enumerate(columns)
        )
    )
