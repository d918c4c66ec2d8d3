"""Allow or block pages by their URL, with rules and with what the rules say about similar paths.

Pages that a rule judges are labelled examples. Every host's paths form a tree of
templates, in which numbers and rare segments are wildcards and branches that the
rules treat alike are merged. Pages without a rule are blocked where their template
holds almost only blocked examples.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkhaus.llm.expressions import lower_ascii
from chunkhaus.session import checkpoint_root

#: Levels of the template tree; the last one takes all that is left of a path.
DEPTH = 3
#: A segment found in a smaller share of its node's pages is a wildcard.
LEAST_SHARE = 0.01
#: Standard errors by which a branch's share of examples must differ from its siblings' to stay apart.
APART = 3
#: Examples that a template is taken to hold besides its own, half of them blocked.
SMOOTHING = 4
#: Share of blocked examples from which a template is rejected.
PURITY = 0.9


@dataclass(frozen=True)
class UrlRule:
    """A verdict (``allow`` or ``block``) for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both are empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits; null where none does."""

    def fitting(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))

    longest_first = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    none = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(fitting, longest_first), none)


_COUNTS = ["n", "allowed", "blocked"]


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTS]


def _apart(name: str) -> Column:
    """Whether a branch's share of the examples differs from that of its siblings."""
    own, siblings = F.col(name), F.col(f"all_{name}") - F.col(name)
    rest, total = F.col("all_n") - F.col("n"), F.col(f"all_{name}") / F.col("all_n")
    variance = total * (1 - total) * (1 / F.col("n") + F.try_divide(F.lit(1), rest))
    return F.coalesce((own / F.col("n") - F.try_divide(siblings, rest)) ** 2 > APART**2 * variance, F.lit(False))


def path_templates(shapes: DataFrame) -> DataFrame:
    """Add ``template`` to rows of ``host``, ``shape`` (a path with # for its numbers), ``n``, ``allowed`` and ``blocked``.

    From the root down, each segment either stays, as a branch of its own, or becomes a
    wildcard together with its rare and its similar siblings. Each level is
    checkpointed.
    """
    checkpoint_root(shapes.sparkSession)
    segments = F.split(F.ltrim("shape", F.lit("/")), "/", DEPTH)
    rows = shapes.withColumns({"segments": segments, "template": F.lit("")})
    for level in range(DEPTH):
        rows = rows.withColumn("segment", F.get("segments", F.lit(level))).checkpoint()
        node = ["host", "template"]
        branches = rows.where("segment IS NOT NULL").groupBy(*node, "segment").agg(*_sums())
        nodes = branches.groupBy(*node).agg(*[F.sum(name).alias(f"all_{name}") for name in _COUNTS])
        own = branches.join(nodes, node).where(F.col("n") >= LEAST_SHARE * F.col("all_n")).where(_apart("blocked") | _apart("allowed"))
        rows = rows.join(own.select(*node, "segment", F.lit(True).alias("own")), [*node, "segment"], "left")
        step = F.when(F.col("own"), F.col("segment")).when(F.col("segment").isNotNull(), "*")
        rows = rows.withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), step), F.lit("")))).drop("own", "segment")
    return rows.drop("segments")


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``row`` (a struct of all columns as given), ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A rule's verdict stands. Other pages are allowed, unless at least PURITY of their
    template's examples, smoothed, are blocked. A null URL, or one without ``://``,
    has an empty host and path. Pages that repeat a URL are judged alike, and each
    counts as an example.
    """
    host, path = split_url(F.col("row.url"))
    rows = pages.select(F.struct("*").alias("row")).select("row", host.alias("host"), path.alias("path"))
    judged = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("shape", F.regexp_replace("path", "[0-9]+", "#"))
    count = lambda verdict: F.count_if(F.col("match.verdict") == verdict)
    shapes = judged.groupBy("host", "shape").agg(F.count("*").alias("n"), count("allow").alias("allowed"), count("block").alias("blocked"))
    templates = path_templates(shapes)
    purity = (F.col("blocked") + SMOOTHING / 2) / (F.col("allowed") + F.col("blocked") + SMOOTHING)
    rejected = templates.groupBy("host", "template").agg(*_sums()).where(purity >= PURITY).select("host", "template")
    # Only shapes that hold pages without a rule matter.
    open_shapes = templates.where("n > allowed + blocked").join(rejected, ["host", "template"], "left_semi")
    found = judged.join(open_shapes.select("host", "shape", F.lit("block").alias("learned")), ["host", "shape"], "left")
    verdict = F.coalesce("match.verdict", "learned", F.lit("allow"))
    return found.select("row", "host", "path", F.col("match.name").alias("rule"), verdict.alias("verdict"))
