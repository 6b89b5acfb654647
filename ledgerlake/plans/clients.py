"""Refresh of several clients in one run, each with its own tables.

A client has a folder of its own below the store's root, with its history, clean and serving tables, so
equal keys of two clients never meet. All configurations and sources are checked before the first write.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.refresh import MONTHLY_TABLE, RISK_TABLE, Platform, Step
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import SOURCES


class InvalidClient(ValueError):
    """A client's configuration can't be used."""


@dataclass(frozen=True)
class Client:
    """What is refreshed for one client. Sources that are left out are not read and count as empty."""

    client_id: str
    sources: Sequence[str] = tuple(SOURCES)
    serving_tables: Sequence[str] = (RISK_TABLE, MONTHLY_TABLE)


def validate_clients(clients: Sequence[Client]) -> None:
    """Raise InvalidClient with every fault found in the configurations."""
    faults, seen = [], set()
    for client in clients:
        # The id names a folder, and some stores don't tell upper from lower case.
        if not re.fullmatch(r"[A-Za-z0-9_-]+", client.client_id):
            faults.append(f"{client.client_id!r}: an id has letters, digits, '_' and '-' only")
        if client.client_id.lower() in seen:
            faults.append(f"{client.client_id!r}: the id is used twice")
        seen.add(client.client_id.lower())
        for kind, chosen, known in (
            ("source", client.sources, SOURCES),
            ("serving table", client.serving_tables, (RISK_TABLE, MONTHLY_TABLE)),
        ):
            faults += [f"{client.client_id!r}: unknown {kind} {name!r}" for name in chosen if name not in known]
    if faults:
        raise InvalidClient("; ".join(faults))


def client_platform(store: LayerStore, client: Client) -> Platform:
    """The layers of one client."""
    return Platform(LayerStore(store.spark, f"{store.root.rstrip('/')}/clients/{client.client_id}"))


def refresh_clients(
    store: LayerStore,
    clients: Sequence[Client],
    read: Callable[[Client, str], DataFrame],
    run_at: datetime,
    as_of: date,
) -> dict[str, list[Step]]:
    """Refresh every client; the steps taken by client id. `read` gives a client's source by name."""
    validate_clients(clients)
    sources = {c.client_id: {name: read(c, name) for name in SOURCES if name in c.sources} for c in clients}
    done: dict[str, list[Step]] = {}
    for client in clients:
        platform, steps = client_platform(store, client), []
        for name, extract in sources[client.client_id].items():
            result = platform.ingest(name, extract, run_at)
            steps.append(Step("bronze", name, result.source_rows, result.inserted_rows))
            steps.append(platform.clean(name, run_at))
        if RISK_TABLE in client.serving_tables:
            steps.append(platform.build_risk_features(as_of))
        if MONTHLY_TABLE in client.serving_tables:
            steps.append(platform.build_analytics_monthly())
        done[client.client_id] = steps
    return done


def risk_features_of_clients(store: LayerStore, clients: Sequence[Client]) -> DataFrame:
    """The stored risk features of all clients that have them, with the column client_id in front."""
    tables = [
        client_platform(store, c).gold(RISK_TABLE).select(F.lit(c.client_id).alias("client_id"), "*")
        for c in clients
        if RISK_TABLE in c.serving_tables
    ]
    if not tables:
        raise InvalidClient("no client has risk features")
    return reduce(DataFrame.unionByName, tables)
