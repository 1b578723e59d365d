"""Column names and schemas for the canonical event logs and the training dataset."""

USER = "user_id"
OFFER = "value_prop_id"
TIME = "timestamp"
AMOUNT = "amount"
LABEL = "clicked"

PAYLOAD = "event_data"
LANDING_DATE = "landed_on"
LOG = "log_name"
DAY = "event_day"
WEEK = "week_start"

PAIR_KEY = (USER, OFFER)
EVENT_KEY = (USER, OFFER, TIME)

# Training dataset columns, in output order.
DATASET_TYPES = {
    "user_id": "string",
    "value_prop_id": "string",
    "timestamp": "timestamp_ntz",
    "clicked": "int",
    "print_count_3w": "bigint",
    "tap_count_3w": "bigint",
    "pay_count_3w": "bigint",
    "total_amount_3w": "double",
}
DATASET_COLUMNS = tuple(DATASET_TYPES)
FEATURES = tuple(name for name in DATASET_COLUMNS if name not in (*EVENT_KEY, LABEL))


def _schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} {DATASET_TYPES[name]}" for name in columns)


PAIR_SCHEMA = _schema(PAIR_KEY)
EVENT_SCHEMA = _schema(EVENT_KEY)
FEATURE_SCHEMA = _schema(FEATURES)
DATASET_SCHEMA = _schema(DATASET_COLUMNS)
STACKED_SCHEMA = f"{LOG} string, {EVENT_SCHEMA}, {AMOUNT} double"
