"""Operators that prepare a text corpus for training language models.

| Module            | What it does                                                          |
| ----------------- | --------------------------------------------------------------------- |
| `exact_copies`    | Groups exact duplicates, ignoring whitespace differences              |
| `near_copies`     | Groups near-duplicates using MinHash and odd sketches over shingles   |
| `repeated_lines`  | Deduplicates lines or paragraphs corpus-wide, keeping the first       |
| `repeated_bytes`  | Removes long duplicate byte sequences using suffix arrays             |
| `quality`         | Scores quality with a quadratic discriminant over text statistics     |
| `toxicity`        | Scores toxicity with a linear model over weighted character n-grams   |
| `personal_data`   | Detects and masks PII: addresses, phone, card and account numbers     |
| `contamination`   | Detects benchmark items inside documents                              |
| `mixing`          | Samples sources in given proportions using fair queueing              |
| `sharding`        | Splits the corpus into shards of roughly equal size                   |

`queries` applies each operator to a data directory, and `corpus_pipeline.py` chains five of them.

An operator takes a DataFrame with an integer `doc_id` and a string `text`, and returns the same
rows with columns added; filtering is left to the caller. All operators follow these rules:

- Other columns pass through under any name, but are replaced if they collide with an output column.
- Null text is treated as empty, and empty input produces empty output.
- Texts are processed in full. Task memory scales with the longest text, not with corpus size.
- IDs may be null or duplicated, and null IDs sort last. Rows with the same ID and text are treated
  as duplicates and all get the same result.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor reruns only
  its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
