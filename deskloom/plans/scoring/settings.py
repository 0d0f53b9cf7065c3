"""Settings for a scoring run."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any
from uuid import uuid4

from deskloom.plans.scoring.catalogue import MAX_PROMPT_PRODUCTS
from deskloom.services.base import ModelSettings

TICKET_FORMATS = ("parquet", "csv")


@dataclass(frozen=True, kw_only=True)
class ScoringSettings(ModelSettings):
    """Inputs, output location and options for a scoring run.

    tickets: a Parquet table or the output of loading exports; with `tickets_format="csv"`, a CSV
        file or a folder of CSV files.
    headers: CSV header overrides for ticket columns, applied to both the tickets and the stored
        results.
    products: a Parquet table or a `.csv` file; if omitted, prompts include no catalogue.
    max_products: maximum number of products; a longer list is rejected.
    output: the folder for the `enriched` and `summary` tables.
    stored_results: external Parquet or CSV results to import into the enriched table.
    resume: skip classified tickets; if False, the run overwrites the table.
    limit: maximum number of unfinished tickets to take, oldest export first, including blank ones.
    run_id: a run restarted with the same ID does not repeat requests whose results were saved,
        and reuses the tickets originally selected by `limit`.
    """

    tickets: str
    output: str
    tickets_format: str = "parquet"
    headers: Mapping[str, str] = field(default_factory=dict)
    products: str | None = None
    product_name_column: str = "product_name"
    product_category_column: str = "category"
    max_products: int = MAX_PROMPT_PRODUCTS
    stored_results: str | None = None
    resume: bool = True
    limit: int | None = None
    run_id: str = field(default_factory=lambda: uuid4().hex)

    def __post_init__(self):
        super().__post_init__()
        if self.tickets_format not in TICKET_FORMATS:
            raise ValueError(f"tickets_format must be one of {TICKET_FORMATS}")
        if self.limit is not None and self.limit < 0:
            raise ValueError("limit must not be negative")
        if not self.run_id.replace("-", "").isalnum():
            raise ValueError("run_id holds only letters, digits and hyphens")

    @classmethod
    def of(cls, **kwargs: Any) -> "ScoringSettings":
        """Build settings from keyword arguments, raising ValueError for unknown names."""
        if unknown := sorted(set(kwargs) - {setting.name for setting in fields(cls)}):
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        return cls(**kwargs)
