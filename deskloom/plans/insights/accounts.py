"""Customer entity resolution and sentiment adjusted for ticket owner effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskloom.functions.customers import contact_address, known_name
from deskloom.functions.scores import SENTIMENT_VALUES
from deskloom.functions.text import trim_whitespace
from deskloom.operators.components import connected_components
from deskloom.operators.lookup import skew_aware_join
from deskloom.operators.ridge import fit_crossed_effects
from deskloom.plans.current import current_results, current_tickets
from deskloom.plans.dashboard.rankings import sentiment_counts, sentiment_tiers
from deskloom.sources.workspace import materialize, materialize_with_metrics

# Ridge penalty, equivalent to this many extra average-sentiment tickets per customer and owner.
SHRINKAGE = 5.0


def identity_groups(tickets: DataFrame, contacts: DataFrame) -> DataFrame:
    """Map each company name to a group of names that match ignoring case or share an email."""
    return _group_company_names(
        materialize(_company_email_pairs(tickets, contacts))
    ).drop("node")


def account_ranking(
    results: DataFrame, tickets: DataFrame, contacts: DataFrame, min_tickets: int
) -> DataFrame:
    """Rank each identity group by sentiment as one `account`, counting its distinct `spellings`.

    Results without a company are matched to an account by contact email. Accounts with fewer than
    `min_tickets` rated tickets are excluded. This prevents a rare spelling or a single contact
    from appearing in a tier on its own.
    """
    company_emails = materialize(_company_email_pairs(tickets, contacts))
    accounts = (
        _group_company_names(company_emails).select("node", "group_name").distinct()
    )

    company = F.lower(known_name("associated_company"))
    email = F.when(
        company.isNull(), _valid_email_or_null(contact_address("associated_contact"))
    )
    match_keys = company.alias("company"), email.alias("address")
    rated = current_results(results, "customer", "sentiment_value", *match_keys)
    counts = sentiment_counts(rated, "company", "address")
    resolved = skew_aware_join(
        counts, _min_node_per_address(company_emails), ["address"]
    )
    resolved = resolved.withColumn("node", F.coalesce("company", "hub"))
    sums = [F.sum(name).alias(name) for name in ("tickets", *SENTIMENT_VALUES)]
    totals = (
        skew_aware_join(resolved, accounts, ["node"])
        .groupBy(F.coalesce("group_name", "customer").alias("account"))
        .agg(F.count_distinct("customer").alias("spellings"), *sums)
        .filter(F.col("tickets") >= min_tickets)
    )
    ranked = sentiment_tiers(totals.withColumnRenamed("account", "customer"))
    return ranked.withColumnRenamed("customer", "account")


def adjusted_sentiment(results: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Compute mean sentiment per customer and ticket owner, raw and adjusted for the other factor."""
    rated = current_results(
        results, "customer", "ticket_owner", "sentiment_value"
    ).dropna()
    pairs = rated.groupBy(
        F.col("customer").alias("a"), F.col("ticket_owner").alias("b")
    )
    cells, metrics = materialize_with_metrics(
        pairs.agg(F.count("*").alias("n"), F.sum("sentiment_value").alias("points")),
        mean=F.expr("coalesce(sum(points) / sum(n), 0)"),
    )
    global_mean = F.lit(metrics["mean"])
    centred = cells.select(
        "a", "b", "n", (F.col("points") - F.col("n") * global_mean).alias("total")
    )

    def summarize_factor(
        entity_type: str, factor: str, effects: DataFrame
    ) -> DataFrame:
        raw_stats = cells.groupBy(factor).agg(
            F.sum("n").alias("tickets"), F.expr("sum(points) / sum(n) AS raw_avg")
        )
        return raw_stats.join(effects, factor).select(
            F.lit(entity_type).alias("kind"),
            F.col(factor).alias("entity"),
            "tickets",
            "raw_avg",
            (global_mean + F.col("effect")).alias("adjusted_avg"),
        )

    customer_effects, owner_effects = fit_crossed_effects(centred, shrinkage)
    return summarize_factor("customer", "a", customer_effects).unionByName(
        summarize_factor("owner", "b", owner_effects)
    )


def _group_company_names(company_emails: DataFrame) -> DataFrame:
    """Return each company name and its `node`, with its group's name, size and ticket count.

    Names that share an email are linked to the minimum name rather than pairwise, so the edge
    count stays linear even for widely shared addresses.
    """
    edges = skew_aware_join(
        company_emails, _min_node_per_address(company_emails), ["address"], "inner"
    )
    components = connected_components(edges.selectExpr("node AS a", "hub AS b"))
    names = (
        company_emails.groupBy("company_name", "node")
        .agg(F.sum("tickets").alias("tickets"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = names.groupBy("component").agg(
        F.min("company_name").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("tickets").alias("group_tickets"),
    )
    return skew_aware_join(names, groups, ["component"]).drop("component", "tickets")


def _min_node_per_address(company_emails: DataFrame) -> DataFrame:
    return (
        company_emails.dropna(subset="address")
        .groupBy("address")
        .agg(F.min("node").alias("hub"))
    )


def _valid_email_or_null(email: Column | str) -> Column:
    email = F.lower(trim_whitespace(email))
    return F.when(email.contains("@"), email)


def _company_email_pairs(tickets: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return distinct (company name, email) pairs with current ticket counts; invalid emails are null."""

    def normalize_pair(company_col: str, email: Column | str) -> list[Column]:
        return [
            known_name(company_col).alias("company_name"),
            _valid_email_or_null(email).alias("address"),
        ]

    ticket_cols = normalize_pair(
        "associated_company", contact_address("associated_contact")
    )
    return (
        current_tickets(tickets, *ticket_cols)
        .unionByName(
            contacts.select(*normalize_pair("company", "email")),
            allowMissingColumns=True,
        )
        .dropna(subset="company_name")
        .groupBy("company_name", "address")
        .agg(F.count("ticket_id").alias("tickets"))
        .withColumn("node", F.lower("company_name"))
    )
