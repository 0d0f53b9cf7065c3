"""Data quality checks on the ticket table, to run before making any paid requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.text import has_text
from deskloom.plans.current import resolve_derived_columns
from deskloom.sources.batch_table import publish
from deskloom.sources.workspace import observe_metrics


def validate_tickets(tickets: DataFrame, folder: str) -> DataFrame:
    """Write current tickets' rule violations to `findings` and return ticket counts per rule."""
    rules = _row_rules()
    row_flags = tickets.select(
        "ticket_id", "exported_at", *[rules[n].alias(n) for n in rules]
    )
    ticket_flags = row_flags.groupBy("ticket_id").agg(
        *[F.max_by(name, "exported_at").alias(name) for name in rules],
        (F.min("exported_at") < F.max("exported_at")).alias("exported_again"),
    )
    rule_names = [name for name in ticket_flags.columns if name != "ticket_id"]
    ticket_flags, observation = observe_metrics(ticket_flags, tickets=F.count("*"))
    findings = (
        ticket_flags.unpivot("ticket_id", rule_names, "rule_name", "met")
        .filter("met")
        .drop("met")
    )
    findings = publish(findings, f"{folder}/findings")

    def summarize_rule(name: str) -> Column:
        flagged_id = F.when(F.col("rule_name") == name, F.col("ticket_id"))
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count(flagged_id).alias("tickets"),
            F.try_divide(F.count(flagged_id), F.lit(observation.get["tickets"])).alias(
                "share"
            ),
            F.min(flagged_id).alias("first_ticket_id"),
        )

    summaries = findings.agg(
        F.array(*[summarize_rule(name) for name in rule_names]).alias("rules")
    )
    return summaries.select(F.inline("rules"))


def _row_rules() -> dict[str, Column]:
    seconds, created, customer = resolve_derived_columns(
        "seconds", "created", "customer"
    )
    return {
        "blank_name": ~has_text("ticket_name"),
        "blank_transcript": ~has_text("query_transcript"),
        "blank_ttc": ~has_text("ttc"),
        "unusable_ttc": has_text("ttc") & seconds.isNull(),
        "blank_date": ~has_text("create_date"),
        "unusable_date": has_text("create_date") & created.isNull(),
        "no_customer": customer.isNull(),
    }
