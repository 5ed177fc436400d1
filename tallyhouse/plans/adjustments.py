"""What each month was invoiced when it closed, and how late data has changed it since.

A month closes when the next one begins, and its invoice counts what had landed by
then.  Instead of computing the datasets anew for every close, each document's
state gets periods of months: its best case row, metadata row and archive events
among all that landed up to the end of a month.  Looking the state up at the close
of the upload or archive month gives the invoice, and looking it up now the
current count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhouse.operators.latest import nulls_highest
from tallyhouse.plans import audit as AU
from tallyhouse.plans import cases as CA
from tallyhouse.plans import metadata as ME
from tallyhouse.plans import templates as TE

# Months are numbered from year 0.  NOW is later than all of them, and FAR ends the periods that still last.
NOW = 1_000_000
FAR = NOW + 1


def month_number(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def landed_month(df: DataFrame) -> DataFrame:
    """Replace landedAt by landedMonth; what landed at an unknown time counts only now."""
    return df.withColumn("landedMonth", F.coalesce(month_number(F.col("landedAt")), F.lit(NOW))).drop("landedAt")


def state_periods(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Per key, the row greatest in ``order`` among those landed so far, for each period fromMonth to before toMonth.

    Rows are reduced to one for each key and landing month before the shuffle, so
    a key needs as many rows as it has landing months, however often it lands.
    """
    columns = [c for c in rows.columns if c not in (*keys, "landedMonth")]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*columns).alias("_row"))
    monthly = rows.groupBy(*keys, "landedMonth").agg(F.max(ranked).alias("_top"))
    so_far = Window.partitionBy(*keys).orderBy("landedMonth")
    return monthly.select(
        *keys,
        F.col("landedMonth").alias("fromMonth"),
        F.coalesce(F.lead("landedMonth").over(so_far), F.lit(FAR)).alias("toMonth"),
        F.max("_top").over(so_far).alias("_top"),
    ).select(*keys, "fromMonth", "toMonth", "_top._row.*")


def firm_periods(documents: DataFrame) -> DataFrame:
    """Which firm each document belonged to, by its highest case version."""
    rows = CA.classify_parsed(CA.parse_documents(documents, ["landedAt"]), ["landedAt"])
    rows = rows.where(F.col("reason").isNull() & F.col("documentId").isNotNull())
    return state_periods(landed_month(rows.select("documentId", "version", "sendingFirm", "landedAt")), ["documentId"], [F.col("version"), F.col("sendingFirm")])


def event_periods(metadata: DataFrame) -> DataFrame:
    """The month in which each document was uploaded or archived (kind), and its template."""
    uploaded, archived = F.col("demandUploadedTimeStamp"), F.col("demandArchivedTimeStamp")
    rows = ME.classify_items(metadata, ["landedAt"]).where(F.col("reason").isNull() & F.col("documentId").isNotNull())
    kinds = [
        F.when(time.isNotNull(), F.struct(F.lit(kind).alias("kind"), month_number(F.timestamp_seconds(time)).alias("month")))
        for kind, time in (("uploaded", uploaded), ("archived", archived))
    ]
    rows = rows.select("documentId", "demandTemplateId", uploaded, archived, "landedAt", F.inline(F.array_compact(F.array(*kinds))))
    return state_periods(landed_month(rows), ["documentId", "kind"], [uploaded, archived, F.col("demandTemplateId")])


def template_periods(templates: DataFrame) -> DataFrame:
    """Whether each template was client-level."""
    rows = TE.build_templates_with_digest(templates, ["landedAt"]).where(F.col("templateId") != "")
    rows = landed_month(rows.select("templateId", "templateName", "version", "landedAt"))
    periods = state_periods(rows, ["templateId"], [*nulls_highest(F.col("version")), F.col("templateName")])
    return periods.select("templateId", "fromMonth", "toMonth", TE.client_level(F.col("templateName")).alias("clientLevel"))


def archive_event_periods(audit: DataFrame) -> DataFrame:
    """How many archive events were tied for each document's latest; each gives a row of the archived dataset."""
    events = AU.classify_events(audit, ["landedAt"]).where(F.col("documentId").isNotNull() & F.col("createdTs").isNotNull())
    once = events.groupBy("_digest").agg(F.min("landedAt").alias("landedAt"), F.any_value("documentId").alias("documentId"), F.any_value("createdTs").alias("createdTs"))
    timed = landed_month(once).groupBy("documentId", "landedMonth", "createdTs").agg(F.count(F.lit(1)).alias("events"))
    monthly = timed.groupBy("documentId", "landedMonth").agg(F.max(F.struct("createdTs", "events")).alias("_top")).select("documentId", "landedMonth", "_top.*")
    so_far = Window.partitionBy("documentId").orderBy("landedMonth")
    periods = monthly.select(
        "*", F.max("createdTs").over(so_far).alias("_latest"), F.coalesce(F.lead("landedMonth").over(so_far), F.lit(FAR)).alias("toMonth")
    )
    tied = F.sum(F.when(F.col("createdTs") == F.col("_latest"), F.col("events"))).over(Window.partitionBy("documentId", "_latest").orderBy("landedMonth"))
    return periods.select("documentId", F.col("landedMonth").alias("fromMonth"), "toMonth", tied.alias("events"))


def _at(left: DataFrame, periods: DataFrame, match: Column, how: str) -> DataFrame:
    """Join each row with the state that held in its month ``seen``."""
    held = (periods["fromMonth"] <= left["seen"]) & (left["seen"] < periods["toMonth"])
    return left.join(periods, match & held, how).drop(periods["fromMonth"], periods["toMonth"])


def invoice_adjustments(documents: DataFrame, metadata: DataFrame, templates: DataFrame, audit: DataFrame) -> DataFrame:
    """Per month and firm, the invoiced uploads and archives and their change since; NULL firms are left out."""
    events = event_periods(metadata)
    month = F.col("month")
    looks = [
        F.when((F.col("fromMonth") <= month) & (month < F.col("toMonth")), month),  # at the close of its month
        F.when(F.col("toMonth") == FAR, F.lit(NOW)),
    ]
    seen = events.select("documentId", "kind", "month", "demandTemplateId", F.explode(F.array_compact(F.array(*looks))).alias("seen"))
    firms, client, archives = firm_periods(documents), template_periods(templates), archive_event_periods(audit)
    seen = _at(seen, firms, seen["documentId"] == firms["documentId"], "inner").drop(firms["documentId"]).where(F.col("sendingFirm").isNotNull())
    seen = _at(seen, client, seen["demandTemplateId"] == client["templateId"], "left")
    own = F.col("demandTemplateId")
    seen = seen.where(own.isNull() | (own == "") | (F.col("clientLevel") == "NO"))
    seen = _at(seen, archives, (seen["documentId"] == archives["documentId"]) & (seen["kind"] == "archived"), "left")

    def count(kind: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("kind") == kind) & when, F.coalesce("events", F.lit(1)))), F.lit(0)).cast("bigint")

    now = F.col("seen") == NOW
    counts = seen.groupBy("month", "sendingFirm").agg(
        *[count(kind, when).alias(name) for name, kind, when in
          [("_up", "uploaded", ~now), ("_ar", "archived", ~now), ("_upNow", "uploaded", now), ("_arNow", "archived", now)]]
    )
    label = F.concat(F.lpad(F.floor(month / 12).cast("string"), 4, "0"), F.lit("-"), F.lpad((month % 12 + 1).cast("string"), 2, "0"))
    return counts.select(
        label.alias("month"),
        "sendingFirm",
        F.col("_up").alias("uploadedInvoiced"),
        F.col("_ar").alias("archivedInvoiced"),
        (F.col("_upNow") - F.col("_up")).alias("uploadedChange"),
        (F.col("_arNow") - F.col("_ar")).alias("archivedChange"),
    )
