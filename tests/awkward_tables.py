"""Generate small input tables of edge-case rows. All content is synthetic test data.

Values are sampled from short lists, so ties, duplicates and nulls are common, timestamps fall
exactly on the cutoffs, and one hot key holds a third of the rows.
"""

import json
import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from tests.support import day

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ONE_MICROSECOND = timedelta(microseconds=1)
MIB = 2**20

TABLE_NAMES = ["orders", "orders", "Orders", "orders ", "a/b=c%", "", "o'neil", "café"]
FILE_NAMES = ["a.dat", "b b+.dat", "_hidden", "x/y%20*.dat", "", "é[1]", "a.dat ", "~@"]
TEXTS = [None, "", " ", "a", "A", "a ", "é", "é", "É \tx\r\n", "null", 'q"\\']
STATUSES = [None, "", "active", "active", "active", "Active ", "closed"]
EMAILS = [None, "", "@x", "x@", "a@b@c", "a b@c", "É@x", "é@x", "t@x\n"]
AMOUNTS = [None, 0.0, -0.0, -3.5, 0.1, 0.2, 7.25, 7.25, 19.99, 1e-7, 1e6]
EXTREME_AMOUNTS = [float("nan"), float("inf"), float("-inf"), 1e300]
RAW_IDS = [
    "7",
    "7",
    "-7",
    "007",
    "3",
    "+3",
    " 3",
    "3.0",
    "C-3",
    "9223372036854775808",
    "",
    "٣",
]
RAW_BOOLEANS = ["TRUE", "false", ""]
RAW_TIMESTAMPS = [
    "2024-01-05 10:00:00",
    "2024-02-29 23:59:59",
    "2024-02-30 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05T10:00:00",
    "2024-01-05 10:00:00.5",
    "2024-01-05 10:00:00\n",
    "2024-1-5 10:00:00",
    "now",
]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "[{}]",
    "{}",
    ' {"name": "padded"} ',
    '{"name": "a"} junk',
    '{"name": "a"}]',
    '{"name": "a"},{"name": "b"}',
    '{"name": "a", "name": "b"}',
    '{"name": "cut',
    "{'name': 'a'}",
    '{"customer_id": 01}',
    '{"customer_id": 1.0, "": 1, "a,b": [], "a.b": {}}',
    '{"na\\u006de": "escaped",\n"status": "two lines"}',
]
CSV_HEADERS = [
    "customer_id,name,email,address,status,load_date",
    "Load_Date,STATUS,customer_id,name",
    "customer_id,name,name,phone,opt_in",
    "name,,a.b,row_id,raw_line, email,x`y",
    "name",
]
MALFORMED_CSV = [
    "",
    "end of export",
    '"open,1,2,3',
    'a"b,1,2,3',
    '"a"b,1,2,3',
    ",,,",
    '"",,,,',
    '""',
]


def _make_boundary_timestamps(days: Sequence[int]) -> list[datetime]:
    return [
        day(number) - offset
        for number in days
        for offset in (ONE_MICROSECOND, timedelta())
    ]


def write_edge_case_tables(
    folder: Path, rows: int, days: Sequence[float], seed: int = 0
) -> str:
    """Write all tables with about ``rows`` rows each, arriving on the given days of January."""
    pick = random.Random(seed).choice
    arrival_times = [
        day(number) + offset
        for number in days
        for offset in (timedelta(), ONE_MICROSECOND)
    ]
    change_times = _make_boundary_timestamps([1, 8, 9, 11, 12, 19, 21, 28])
    pre_epoch_times = [
        datetime(1900, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    timestamps = [*change_times, None, *pre_epoch_times]
    ages = (400, 364, 274, 200, 183, 91, 30, -1)
    history_times = [
        day(-age) + offset for age in ages for offset in (ONE_MICROSECOND, timedelta())
    ]

    def make_key() -> int | None:
        return pick(
            [
                7,
                7,
                7,
                7,
                None,
                -1,
                2**62,
                *(pick(range(rows // 8 + 1)) for _ in range(5)),
            ]
        )

    def make_last_updated(committed_at: datetime) -> datetime | None:
        return pick([ts for ts in timestamps if ts is None or ts <= committed_at])

    def make_amount() -> float | None:
        return pick(EXTREME_AMOUNTS if pick(range(25)) == 0 else AMOUNTS)

    def make_email() -> str | None:
        return pick(
            [pick(EMAILS), pick([" U", "u"]) + f"{pick(range(rows + 1))}@example.test"]
        )

    def make_payload() -> dict | None:
        tags = pick([None, [], [None], ["a", None]])
        return pick(
            [
                None,
                *3 * [{"channel": pick(TEXTS[:4]), "tags": tags, "note": pick(TEXTS)}],
            ]
        )

    def make_json_line() -> str:
        record = {
            "customer_id": pick([*RAW_IDS, 7, 7, 3, 2.5, 10**19, None, True]),
            "name": pick([*TEXTS, 5]),
            pick(["email", "Email"]): make_email(),
            "address": pick([*TEXTS, {"street": None}]),
            "status": pick([*STATUSES, []]),
            "load_date": pick([*RAW_TIMESTAMPS, None, 1700000000]),
            "phone": pick([None, "", "555", 555]),
            "loyalty_points": pick([*RAW_IDS, -4, 1.5, 120.0, None]),
        }
        line = json.dumps(
            {name: value for name, value in record.items() if pick(range(5))}
        )
        return pick([line, line, pick(MALFORMED_JSON)])

    def make_header_line(landed_at: datetime) -> str:
        return pick(CSV_HEADERS[:2] if landed_at < day(11) else CSV_HEADERS)

    def make_csv_line(header: str) -> str:
        choices = {
            "customer_id": RAW_IDS,
            "load_date": RAW_TIMESTAMPS,
            "opt_in": RAW_BOOLEANS,
        }
        names = header.lower().split(",")
        values = [pick(choices.get(name, TEXTS[1:] + ["1,5"])) for name in names]
        quoted = ['"' + value.replace('"', '""') + '"' for value in values]
        fields = [
            q if set(v) & set('",\r\n') else pick([q, v])
            for v, q in zip(values, quoted)
        ]
        return pick([",".join(fields)] * 3 + [pick(MALFORMED_CSV)])

    def make_log_timestamp() -> str:
        ts = day(pick(range(-20, 31))) + pick(
            [timedelta(), timedelta(hours=2), ONE_MICROSECOND * 500]
        )
        return pick(
            [str(ts.replace(tzinfo=None))] * 6 + [pick(RAW_TIMESTAMPS), "2024-01"]
        )

    def write_table(
        name: str, count: int, /, **columns: tuple[pa.DataType, Callable]
    ) -> None:
        records = []
        for number in random.Random(seed).sample(range(-5, count - 5), count):
            row = {"number": number}
            for column, (_, make_value) in columns.items():
                row[column] = make_value(row)
            records.append(row)
        schema = pa.schema(
            {column: data_type for column, (data_type, _) in columns.items()}
        )
        parquet.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )

    def one_of(data_type: pa.DataType, values: Sequence) -> tuple:
        return data_type, lambda _: pick(values)

    unique_id_col = (pa.int64(), lambda row: row["number"])
    key_col = (pa.int64(), lambda _: make_key())
    text_col = one_of(pa.string(), TEXTS)
    flag_col = one_of(pa.bool_(), [True, False])
    table_name_col = one_of(pa.string(), TABLE_NAMES)
    name_col = one_of(pa.string(), TEXTS[:4])
    hash_col = one_of(pa.string(), [None, "h", "H", "k"])
    landing_cols = {
        "file_name": one_of(pa.string(), FILE_NAMES),
        "landed_at": one_of(TIMESTAMP_TYPE, arrival_times),
    }
    customer_cols = {
        "customer_id": key_col,
        "name": one_of(pa.string(), ["a"] * 30 + TEXTS),
        "email": (pa.string(), lambda _: pick([None, None, make_email()])),
        "address": one_of(pa.string(), [None] * 30 + TEXTS),
        "status": one_of(pa.string(), STATUSES),
        "load_date": one_of(TIMESTAMP_TYPE, timestamps),
    }
    fact_cols = {
        "some_dimension_column": text_col,
        "some_measure_column": (pa.float64(), lambda _: make_amount()),
        "other_measure": one_of(pa.int32(), [None, -1, 0, 1, 1, 2**31 - 1]),
        "customer_id": key_col,
    }
    payload_type = pa.struct(
        {"channel": pa.string(), "tags": pa.list_(pa.string()), "note": pa.string()}
    )

    write_table(
        "event_files",
        rows,
        row_id=unique_id_col,
        **landing_cols,
        primary_key=text_col,
        event_timestamp=one_of(TIMESTAMP_TYPE, timestamps),
        id=key_col,
        name=name_col,
        hash=hash_col,
        payload=(payload_type, lambda _: make_payload()),
    )
    write_table(
        "hash_history",
        rows // 4,
        id=key_col,
        name=name_col,
        start_date=one_of(TIMESTAMP_TYPE, history_times),
        end_date=one_of(TIMESTAMP_TYPE, [None] * 9 + history_times),
        is_current=flag_col,
        hash=hash_col,
        event_timestamp=one_of(TIMESTAMP_TYPE, timestamps),
    )
    write_table(
        "customer_files", rows, row_id=unique_id_col, **landing_cols, **customer_cols
    )
    json_col = (pa.string(), lambda _: make_json_line())
    write_table(
        "customer_json", rows, line_id=unique_id_col, **landing_cols, raw_line=json_col
    )
    write_table(
        "customer_csv",
        rows,
        line_id=unique_id_col,
        **landing_cols,
        header_line=(pa.string(), lambda row: make_header_line(row["landed_at"])),
        raw_line=(pa.string(), lambda row: make_csv_line(row["header_line"])),
    )
    write_table(
        "customer_history",
        rows // 3,
        surrogate_key=(
            pa.string(),
            lambda row: pick("aZé\U0001f600ﬁ") + str(row["number"]),
        ),
        **customer_cols,
        effective_date=one_of(TIMESTAMP_TYPE, history_times),
        expiry_date=one_of(TIMESTAMP_TYPE, [None, *history_times]),
        is_current=flag_col,
        batch_id=one_of(pa.int64(), range(365)),
    )
    write_table(
        "source_changes",
        2 * rows,
        change_id=unique_id_col,
        committed_at=one_of(TIMESTAMP_TYPE, arrival_times),
        source_table=table_name_col,
        id=key_col,
        last_updated=(
            TIMESTAMP_TYPE,
            lambda row: make_last_updated(row["committed_at"]),
        ),
        **fact_cols,
        remark=text_col,
    )
    write_table(
        "day_changes",
        rows // 20,
        change_id=unique_id_col,
        source_table=table_name_col,
        id=key_col,
        last_updated=one_of(TIMESTAMP_TYPE, [None, *history_times]),
        **fact_cols,
    )
    write_table(
        "source_deletes",
        rows // 3,
        id=key_col,
        source_table=table_name_col,
        committed_at=one_of(TIMESTAMP_TYPE, arrival_times),
    )
    write_table(
        "silver_records",
        rows,
        id=key_col,
        source_table=one_of(pa.string(), TABLE_NAMES[:-1]),
        last_updated=one_of(TIMESTAMP_TYPE, history_times),
        **fact_cols,
        source_watermark=(TIMESTAMP_TYPE, lambda row: row["last_updated"]),
        ingestion_timestamp=one_of(TIMESTAMP_TYPE, history_times),
    )
    write_table(
        "control_marks",
        min(rows, 4),
        table_name=(
            pa.string(),
            lambda row: ["orders", "ORDERS", "", "o'neil"][row["number"] % 4],
        ),
        last_processed_timestamp=one_of(TIMESTAMP_TYPE, change_times),
        processed_at=one_of(TIMESTAMP_TYPE, change_times),
    )
    write_table(
        "run_logs",
        2 * rows,
        run_time=(pa.string(), lambda _: make_log_timestamp()),
        source_table=table_name_col,
        records_processed=one_of(pa.int64(), [0, 0, -5, 10, 2**40]),
        last_watermark=(pa.string(), lambda _: make_log_timestamp()),
        status=one_of(pa.string(), ["SUCCESS"] * 4 + ["FAILED", "success"]),
    )
    write_table(
        "storage_files",
        rows,
        file_path=(pa.string(), lambda row: f"f{row['number']}"),
        table_path=table_name_col,
        size_bytes=one_of(
            pa.int64(), [-1, 0, 1, 40 * MIB, 64 * MIB - 1, 64 * MIB, 2**40]
        ),
        modified_at=one_of(
            TIMESTAMP_TYPE, [day(1), day(25) - ONE_MICROSECOND, day(25), day(31)]
        ),
        is_committed=one_of(pa.bool_(), [True, True, False]),
        superseded_at=one_of(
            TIMESTAMP_TYPE, [None] * 5 + [day(25) - ONE_MICROSECOND, day(25), day(40)]
        ),
    )
    return str(folder)
