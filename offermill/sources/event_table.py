"""Split a table of mixed event types into the prints, taps and pays logs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from offermill.columns import AMOUNT, OFFER, TIME, USER
from offermill.logs import EventLogs


@dataclass(frozen=True)
class EventMapping:
    """Source expressions for the canonical columns, and the event type value for each log."""

    kind: Column
    user: Column
    offer: Column
    time: Column
    amount: Column
    print_kind: str = "view"
    tap_kind: str = "click"
    pay_kind: str = "purchase"


def split_event_table(events: DataFrame, mapping: EventMapping) -> EventLogs:
    """Split ``events`` into canonical logs by event type, dropping unmapped types."""
    key_cols = (
        mapping.user.alias(USER),
        mapping.offer.alias(OFFER),
        mapping.time.alias(TIME),
    )

    def select_events(event_type: str, *extra_cols: Column) -> DataFrame:
        return events.where(mapping.kind == event_type).select(*key_cols, *extra_cols)

    return EventLogs(
        prints=select_events(mapping.print_kind),
        taps=select_events(mapping.tap_kind),
        pays=select_events(mapping.pay_kind, mapping.amount.alias(AMOUNT)),
    ).canonical()
