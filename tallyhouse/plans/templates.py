"""The raw templates table and the current version of each template."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import numbers as N
from tallyhouse.functions import variant as V
from tallyhouse.operators.latest import latest_by, nulls_highest
from tallyhouse.schemas import TEMPLATES
from tallyhouse.sources.landed import item_digest


def build_templates(templates: DataFrame) -> DataFrame:
    """One row per distinct template item, incomplete ones included; the config is stored as JSON text."""
    return build_templates_with_digest(templates).drop("_digest")


def build_templates_with_digest(templates: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The raw template rows with the digest of their item text and the landed columns named in ``keep``."""
    keep = keep or []
    v = F.col("_v")
    config = V.at(v, "$.defaultDemandConfig")
    parsed = templates.select(item_digest(F.col("item")).alias("_digest"), *keep, V.parse(F.col("item")).alias("_v"))
    cols = {
        "templateId": V.text(V.at(v, "$.templateId")),
        "templateName": V.text(V.at(v, "$.templateName")),
        "version": N.round_half_away(N.to_double(V.at(v, "$.version")), "int"),
        "defaultDemandConfig": F.when(V.is_string(config), V.text(config)).when(
            config.isNotNull() & ~V.is_null(config), F.to_json(config)
        ),
    }
    return (
        parsed.select("_digest", *keep, *[cols[f.name].cast(f.dataType).alias(f.name) for f in TEMPLATES.fields])
        .distinct()
    )


def client_level(name) -> F.Column:
    """'YES' when the lower-cased template name contains 'client', else 'NO' (NULL names too)."""
    return F.when(F.lower(name).contains("client"), F.lit("YES")).otherwise(F.lit("NO"))


def latest_template_version(raw_templates: DataFrame) -> DataFrame:
    """Current version of each template id with its client-level flag.

    Blank and NULL ids are ignored; a NULL version ranks highest, and ties go
    to the greatest name.
    """
    usable = raw_templates.where(F.col("templateId").isNotNull() & (F.col("templateId") != ""))
    current = latest_by(usable, ["templateId"], [*nulls_highest(F.col("version")), F.col("templateName")])
    return current.select("templateId", "templateName", "version", client_level(F.col("templateName")).alias("clientLevel"))
