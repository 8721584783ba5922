"""Dirty copies of the tables, with the edge cases their contracts allow. Corruption is synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import write_part_file

NAN, INF = float("nan"), float("inf")
_PROSPECT_LINE_SUFFIX = "single,degree,no,no,no,mobile,may,mon,{},1,999,0,unknown"

# For each table and column: the fraction of rows to overwrite, and the values to sample from.
CORRUPTION_SPECS = {
    "bank_contacts": {
        "job": (
            0.4,
            ["unknown", "", " a ", 'q"q', "x\r\ny", "x\ry", "#c", "\\", "é", "𝓏", "ｚ"],
        ),
        "loan": (1, [None]),
        "housing": (1, ["unknown"]),
        "campaign": (1, [3]),
        "duration": (0.1, [None, -5, 10**12]),
        "y": (0.1, [None, "unknown", "YES"]),
    },
    "prospect_lines": {
        "line_text": (
            0.4,
            [
                None,
                "",
                '7,1,"a,""b""",' + _PROSPECT_LINE_SUFFIX.format('"12"'),
                '7,,"",' + _PROSPECT_LINE_SUFFIX.format("-0"),
                "8,2,back\\," + _PROSPECT_LINE_SUFFIX.format("9" * 18),
                "8,2,a," + _PROSPECT_LINE_SUFFIX.format("9" * 19),
                '9,3,stray"quote,' + _PROSPECT_LINE_SUFFIX.format(1),
                '9,3,"open,' + _PROSPECT_LINE_SUFFIX.format(1),
                '9,3,"a"b,' + _PROSPECT_LINE_SUFFIX.format(1),
                "9, 3,a," + _PROSPECT_LINE_SUFFIX.format(1),
                "9,٣,a," + _PROSPECT_LINE_SUFFIX.format(1.5),
                '"",3,a,' + _PROSPECT_LINE_SUFFIX.format(1),
                "10" + "," * 15,
            ],
        )
    },
    "credit_accounts": {
        "sex": (1, [None]),
        "pay_0": (0.2, [None, 77, -9]),
        "limit_bal": (0.2, [NAN, INF, -INF, None, -0.0]),
        "pay_amt5": (1, [0.1]),
        "default_next_month": (0.1, [None, 2]),
    },
    "wide_samples": {
        "feature_0": (1, [None, NAN]),
        "feature_1": (1, [0.0, -0.0]),
        "feature_2": (0.3, [INF, -INF, None]),
        "feature_3": (1, [0.1] * 60 + [7.0]),
        "feature_4": (0.9, [None]),
        "feature_5": (1, [1e4 + step / 1000 for step in range(200)]),
        "label": (0.1, [None]),
    },
    "model_scores": {
        "run_id": (0.4, [1]),
        "score": (0.3, [0.0, -0.0, 0.5, 1.0, 5e-324, NAN, None, 1.5]),
        "logits": (
            0.05,
            [[], [0.0] * 10, [3e3, None] * 5, [3e3, -3e3] * 5, [INF] + [0.0] * 9],
        ),
        "label": (0.05, [None, 10, 9]),
    },
    "batch_logs": {
        "loss": (0.3, [NAN, INF, None]),
        "correct": (0.3, [None]),
        "batch_seconds": (0.3, [NAN, None]),
    },
    "color_images": {
        "pixels": (0.2, [None, [], [255] * 3072]),
        "label": (0.3, [None, -1, 10]),
    },
    "gray_images": {
        "pixels": (0.2, [None, [1], [0] * 784]),
        "label": (0.3, [None, -1, 10]),
    },
    "canvas_requests": {},
    "column_types": {},
    "tree_nodes": {},
    "saved_tensors": {},
}

# The tables that may contain duplicate rows, and their deduplication keys.
DEDUP_KEYS = {
    "prospect_lines": ["file_id", "line_no"],
    "model_scores": ["score_id"],
    "batch_logs": ["run_id", "worker", "epoch", "phase", "batch_no"],
    "canvas_requests": ["request_id"],
}


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    """Corrupt and shuffle each table and split it into three files. Tables that allow duplicates
    get about 60% more rows as duplicates, most of them of a single row."""
    rng = np.random.default_rng(0)
    for name, spec in CORRUPTION_SPECS.items():
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = table.to_pylist()
        if name in DEDUP_KEYS:
            rows = list(
                {
                    tuple(row[key] for key in DEDUP_KEYS[name]): row for row in rows
                }.values()
            )
        for row in rows:
            for column, (fraction, choices) in spec.items():
                if rng.random() < fraction:
                    row[column] = choices[rng.integers(len(choices))]
        if name in DEDUP_KEYS:
            rows += [rows[-1]] * (len(rows) // 2) + rows[::10]
        shuffled = pa.Table.from_pylist(rows, table.schema).take(
            rng.permutation(len(rows))
        )
        for part, indices in enumerate(np.array_split(np.arange(len(rows)), 3)):
            write_part_file(target_dir, name, shuffled.take(indices), f"part_{part}")
