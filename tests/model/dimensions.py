from collections import defaultdict
from functools import partial

from tests.model.shop import group_by
from tests.model.values import (
    boolean,
    day,
    moment,
    parse_money,
    parse,
    text,
    utc,
    whole,
)


def user_dimension_wide(shop):
    for key in shop.replayed.keys_of("dim_user_info"):
        get_cell = partial(shop.replayed.value, "dim_user_info", key)
        yield (
            *(
                key,
                get_cell("login_name"),
                get_cell("name"),
                get_cell("email"),
                whole(get_cell("user_level"), 32),
            ),
            *(
                day(get_cell("birthday")),
                get_cell("gender"),
                whole(get_cell("province_id")),
            ),
            *(
                parse_money(get_cell("balance")),
                moment(get_cell("create_time")),
                moment(get_cell("operate_time")),
            ),
        )


def sku_dimension_flat(shop):
    get_cell = shop.replayed.value
    for key in shop.replayed.keys_of("dim_sku_info"):
        row = [
            key,
            get_cell("dim_sku_info", key, "name"),
            parse_money(get_cell("dim_sku_info", key, "price")),
        ]
        for dimension in ("spu", "brand", "category"):
            join_key = get_cell("dim_sku_info", key, f"{dimension}_id")
            row += [join_key, get_cell(f"dim_{dimension}_info", join_key, "name")]
        parent_id = get_cell("dim_category_info", row[-2], "parent_id")
        yield *row, get_cell("dim_category_info", parent_id, "name")


def sku_attributes(shop):
    for key in shop.replayed.keys_of("dim_sku_info"):
        attrs = parse(shop.replayed.value("dim_sku_info", key, "attrs"))
        for name, value in attrs.items() if isinstance(attrs, dict) else ():
            for index, element in enumerate(
                value if isinstance(value, list) else [value]
            ):
                yield key, name, index, text(element)


def dimensions_as_of(shop):
    def filter_before_cutoff(records):
        return [
            record for record in records if record.arrived_at < utc(2025, 3, 10, 12)
        ]

    return shop.sync(
        filter_before_cutoff(shop.events), filter_before_cutoff(shop.messages)
    ).tables.cells()


def dimension_diff(shop):
    def build_snapshot(cutoff):
        return shop.stored().apply(
            *(w for w in shop.writes if w.change.arrived_at < cutoff)
        )

    for *cell, old, new in build_snapshot(utc(2025, 3, 7)).differences(
        build_snapshot(utc(2025, 3, 14))
    ):
        yield *cell, (
            "added" if old is None else "removed" if new is None else "changed"
        ), old, new


def user_history(shop):
    tables = shop.stored()
    transitions_by_key = defaultdict(list)

    def record_transition(key, seq, timestamp):
        state = [
            tables.value("dim_user_info", key, name)
            for name in ("user_level", "province_id")
        ]
        state = state if ("dim_user_info", key) in tables else None
        if not transitions_by_key[key] or transitions_by_key[key][-1][0] != state:
            transitions_by_key[key].append((state, seq, timestamp))

    for key in tables.keys_of("dim_user_info"):
        record_transition(key, None, None)
    for write in (write for write in shop.writes if write.sink == "dim_user_info"):
        tables.apply(write)
        record_transition(write.key, write.seq, write.change.arrived_at)
    for key, transitions in transitions_by_key.items():
        intervals = [
            pair
            for pair in zip(transitions, transitions[1:] + [(None,) * 3])
            if pair[0][0]
        ]
        for version, (
            (state, start_seq, valid_from),
            (_, end_seq, valid_to),
        ) in enumerate(intervals, 1):
            yield key, version, *state, start_seq, end_seq, valid_from, valid_to


def sku_daily_snapshots(shop):
    writes = [write for write in shop.writes if write.sink == "dim_sku_info"]
    for snapshot_date in {message.arrived_at.date() for message in shop.messages}:
        tables = shop.stored().apply(
            *(w for w in writes if w.change.arrived_at.date() <= snapshot_date)
        )
        for key in tables.keys_of("dim_sku_info"):
            get_cell = partial(tables.value, "dim_sku_info", key)
            typed_values = (
                parse_money(get_cell("price")),
                whole(get_cell("stock")),
                boolean(get_cell("is_sale")),
            )
            yield snapshot_date, key, *typed_values, get_cell("brand_id")


def lookup_dimension_rows(shop):
    comments = shop.first_inserts("comment_info").values()
    join_keys = {"dim_user_info": "user_id", "dim_sku_info": "sku_id"}
    for row in {
        (sink, comment.data.get(join_keys[sink]))
        for comment in comments
        for sink in join_keys
    }:
        cells = shop.replayed.values_of(row)
        yield from ((*row, *column, value, True) for column, value in cells.items())
        if not cells and row[1] is not None:
            yield *row, "", "", None, False


def category_paths(shop):
    for key in shop.replayed.keys_of("dim_category_info"):
        path, status = _resolve_category_path(shop.replayed, key)
        if status == "cycle":
            yield key, status, None, None, None
        else:
            yield key, status, path[-1], len(path) - 1, "/".join(reversed(path))


def category_rollup(shop):
    tables = shop.replayed
    subtrees = defaultdict(list)
    get_cell = partial(tables.value, "dim_sku_info")
    skus_by_category = group_by(
        tables.keys_of("dim_sku_info"), lambda key: get_cell(key, "category_id")
    )
    for key in tables.keys_of("dim_category_info"):
        for ancestor in _resolve_category_path(tables, key)[0]:
            subtrees[ancestor].append(key)
    for key, subtree in subtrees.items():
        sku_ids = [
            sku_id for category in subtree for sku_id in skus_by_category[category]
        ]
        stock = sum(whole(get_cell(sku_id, "stock"), 32) or 0 for sku_id in sku_ids)
        yield key, len(subtree), len(sku_ids), len(skus_by_category[key]), stock


def _resolve_category_path(tables, key):
    path = [key]
    while (
        parent_id := tables.value("dim_category_info", path[-1], "parent_id")
    ) is not None:
        if ("dim_category_info", parent_id) not in tables:
            return path, "orphan"
        if parent_id in path:
            return path, "cycle"
        path.append(parent_id)
    return path, "rooted"
