"""Text of pending files, by type, as columns ``text, pages, failed, error``.

Text and Markdown files are decoded as UTF-8 on the JVM, each invalid byte
sequence becoming U+FFFD. PDFs go through ``sources.pdf`` in a Python UDF,
after a repartition so that one large listing file does not become one task.
Word files are not supported and become error rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.sources.inbox import eligible, extension, file_name
from chunkhaus.sources.pdf import MAX_SECONDS, read_pdf
from chunkhaus.session import ensure_importable

PDF_RESULT = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("pages", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def decode_utf8(content: str = "content"):
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.expr(f"make_valid_utf8(CAST({content} AS STRING))")


def with_type(listing: DataFrame) -> DataFrame:
    return listing.withColumn("source_type", extension(file_name(F.col("path"))))


def extract_text(listing: DataFrame) -> DataFrame:
    """Text of .txt and .md files; .docx files become unsupported-type errors."""
    files = with_type(listing.where(eligible(listing))).where(
        F.col("source_type").isin("txt", "md", "docx")
    )
    is_docx = F.col("source_type") == "docx"
    return files.select(
        F.col("path").alias("source_path"),
        "source_type",
        F.when(~is_docx, decode_utf8()).alias("text"),
        is_docx.alias("failed"),
        F.when(is_docx, F.lit("unsupported_type: docx")).alias("error"),
    )


def with_pdf_text(pdfs: DataFrame, max_seconds: float = MAX_SECONDS) -> DataFrame:
    """Add ``text, pages, error`` parsed from each row's PDF ``content``."""
    ensure_importable(pdfs.sparkSession)

    # Rows go to a plain UDF a hundred at a time, so few files are held at once.
    @F.udf(PDF_RESULT, useArrow=False)
    def parse(content):
        return read_pdf(content, max_seconds)

    parsed = pdfs.withColumn("_pdf", parse(F.col("content")))
    return parsed.select(
        *pdfs.columns,
        F.col("_pdf.text").alias("text"),
        F.col("_pdf.pages").alias("pages"),
        F.col("_pdf.error").alias("error"),
    )


def extract_pdf(listing: DataFrame, partitions: int | None = None, max_seconds: float = MAX_SECONDS) -> DataFrame:
    """Text and page count of each PDF; a failure affects only its own row."""
    pdfs = with_type(listing.where(eligible(listing))).where(F.col("source_type") == "pdf")
    if partitions:
        pdfs = pdfs.repartition(partitions)
    return with_pdf_text(pdfs, max_seconds).select(
        F.col("path").alias("source_path"),
        "pages",
        "text",
        F.col("error").isNotNull().alias("failed"),
        "error",
    )


def extract_documents(listing: DataFrame, pdf_partitions: int | None = None) -> DataFrame:
    """All eligible files: ``path, source_type, text, pages, error`` (error NULL when read).

    Text files whose text is empty or only white space are errors too, since
    they give no chunks.
    """
    typed = with_type(listing.where(eligible(listing)))
    plain = typed.where(F.col("source_type").isin("txt", "md")).select(
        "*", decode_utf8().alias("text"), F.lit(None).cast("int").alias("pages"),
        F.lit(None).cast("string").alias("error"),
    )
    docx = typed.where(F.col("source_type") == "docx").select(
        "*", F.lit(None).cast("string").alias("text"), F.lit(None).cast("int").alias("pages"),
        F.lit("unsupported_type: docx").alias("error"),
    )
    pdf_files = typed.where(F.col("source_type") == "pdf")
    if pdf_partitions:
        pdf_files = pdf_files.repartition(pdf_partitions)
    pdf = with_pdf_text(pdf_files)
    docs = plain.unionByName(docx).unionByName(pdf)
    blank = F.col("error").isNull() & ~F.coalesce(F.col("text").rlike(r"(?U)\S"), F.lit(False))
    return docs.withColumn(
        "error", F.when(blank, F.lit("no text: file is empty or only white space")).otherwise(F.col("error"))
    )
