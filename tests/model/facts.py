from collections import defaultdict
from datetime import timedelta
from functools import partial

from tests.model.shop import get_first_per_key, group_by
from tests.model.values import (
    decode,
    from_epoch,
    moment,
    parse_money,
    parse,
    texts,
    whole,
)


def split_traffic_log(shop):
    struct_fields = {"start": "entry", "page": "stay_ms", "err": "code"}
    array_fields = {"action": "action_id", "display": "sku_id"}
    for row in shop.records("topic_log"):
        if not isinstance(log := parse(decode(row["value"])), dict):
            continue
        common = texts(log.get("common"))
        page = texts(log.get("page"))
        event_time = from_epoch(whole(texts(log).get("ts")), "milliseconds")
        position = row["topic_partition"], row["topic_offset"]
        context = common.get("mid"), common.get("uid"), page.get("page_id"), event_time
        for name, field in struct_fields.items():
            if isinstance(log.get(name), dict):
                yield f"dwd_traffic_{name}", *position, 0, *context, texts(
                    log[name]
                ).get(field)
        for name, field in array_fields.items():
            items = log.get(f"{name}s")
            for index, item in enumerate(items if isinstance(items, list) else ()):
                yield f"dwd_traffic_{name}", *position, index, *context, texts(
                    item
                ).get(field)


def user_register(shop):
    for user in shop.first_inserts("user_info").values():
        if user.id:
            create_time = moment(user.data.get("create_time"))
            yield user.id, user.seq, create_time, create_time and create_time.date()


def trade_cart_add(shop):
    for c in get_first_per_key(
        (c for c in shop.changes if c.table == "cart_info"), lambda c: c.value
    ):
        old_quantity = {"insert": 0, "update": whole(c.old.get("sku_num"))}.get(c.type)
        new_quantity = whole(c.data.get("sku_num"))
        if None not in (old_quantity, new_quantity) and new_quantity > old_quantity:
            yield c.seq, c.id, *_columns(
                c, "user_id", "sku_id"
            ), new_quantity - old_quantity, c.time


def trade_order_detail(shop):
    orders = shop.first_inserts("order_info")
    for line in _lines(shop):
        order_id, sku_id, price, create_time = _columns(
            line, "order_id", "sku_id", "order_price", "create_time"
        )
        if order := orders.get(order_id):
            typed_values = (
                _parse_quantity(line),
                parse_money(price),
                _calculate_line_amount(line),
                moment(create_time),
            )
            yield line.id, order_id, *_columns(
                order, "user_id", "province_id"
            ), sku_id, *typed_values


def trade_order_payment_success(shop):
    lines_by_order = group_by(_lines(shop), lambda line: line.data.get("order_id"))
    for payment in shop.first_turns(
        "payment_info", "payment_status", "success"
    ).values():
        order_id, payment_type = _columns(payment, "order_id", "payment_type")
        for line in () if order_id is None else lines_by_order[order_id]:
            if abs(line.arrived_at - payment.arrived_at) <= timedelta(hours=24):
                sku_id = line.data.get("sku_id")
                yield payment.id, line.id, order_id, sku_id, payment_type, _calculate_line_amount(
                    line
                ), payment.time


def trade_order_cancel(shop):
    cancelled_orders = shop.first_turns("order_info", "order_status", "cancelled")
    for line in _lines(shop):
        if order := cancelled_orders.get(line.data.get("order_id")):
            ids = line.id, order.id, order.data.get("user_id"), line.data.get("sku_id")
            yield *ids, _parse_quantity(line), _calculate_line_amount(line), order.time


def trade_order_refund(shop):
    orders = shop.first_inserts("order_info")
    for refund in shop.first_inserts("refund_info").values():
        order_id, sku_id, reason_code = _columns(
            refund, "order_id", "sku_id", "reason_code"
        )
        user_fields = _columns(orders.get(order_id), "user_id", "province_id")
        reason_fields = reason_code, shop.replayed.value(
            "dim_code_dict", reason_code, "name"
        )
        amount = parse_money(refund.data.get("refund_amount"))
        yield refund.id, order_id, *user_fields, sku_id, *reason_fields, amount, refund.time


def trade_refund_payment_success(shop):
    orders = shop.first_inserts("order_info")
    refunds = shop.first_inserts("refund_info")
    for payment in shop.first_turns(
        "refund_payment", "refund_status", "success"
    ).values():
        refund_id, amount = _columns(payment, "refund_id", "total_amount")
        order_id, sku_id = _columns(refunds.get(refund_id), "order_id", "sku_id")
        user_fields = _columns(orders.get(order_id), "user_id", "province_id")
        yield payment.id, refund_id, order_id, sku_id, *user_fields, parse_money(
            amount
        ), payment.time


def interaction_comment_info(shop):
    for comment, tables in shop.with_tables_before(
        shop.first_inserts("comment_info").values()
    ):
        values = _columns(comment, "user_id", "sku_id", "order_id", "appraise")
        appraise_name = tables.value("dim_code_dict", values[-1], "name")
        yield comment.id, comment.seq, *values, appraise_name, comment.data.get(
            "comment_txt"
        ), comment.time


def order_lines_as_of(shop):
    for line, tables in shop.with_tables_before(_lines(shop)):
        sku_id = line.data.get("sku_id")
        get_cell = partial(tables.value, "dim_sku_info", sku_id)
        sku_fields = (
            ("dim_sku_info", sku_id) in tables,
            get_cell("name"),
            parse_money(get_cell("price")),
        )
        brand_fields = get_cell("brand_id"), tables.value(
            "dim_brand_info", get_cell("brand_id"), "name"
        )
        yield line.id, line.seq, sku_id, *sku_fields, *brand_fields


def stream_brand_revenue(shop):
    def get_group_key(line):
        create_time = moment(line.data.get("create_time"))
        brand_id = shop.replayed.value(
            "dim_sku_info", line.data.get("sku_id"), "brand_id"
        )
        return create_time and create_time.date(), brand_id or ""

    for (day, brand_id), lines in group_by(_lines(shop), get_group_key).items():
        if day:
            brand_name = shop.replayed.value("dim_brand_info", brand_id, "name")
            order_ids = {line.data.get("order_id") for line in lines} - {None}
            sums = (
                sum(measure(line) or 0 for line in lines)
                for measure in (_parse_quantity, _calculate_line_amount)
            )
            yield day, brand_id, brand_name, len(lines), len(order_ids), *sums


def trade_province_summary(shop):
    orders = shop.first_inserts("order_info")
    # Index of order_id in each fact type's rows. The last two fields are always amount and time.
    order_id_indexes = {
        trade_order_detail: 1,
        trade_order_payment_success: 2,
        trade_order_cancel: 1,
        trade_refund_payment_success: 2,
    }
    groups = defaultdict(lambda: {fact_fn: [] for fact_fn in order_id_indexes})
    for fact_fn, order_id_index in order_id_indexes.items():
        for fact in fact_fn(shop):
            (province_id,) = _columns(orders.get(fact[order_id_index]), "province_id")
            if fact[-1]:
                groups[fact[-1].date(), province_id or ""][fact_fn].append(fact)
    for (day, province_id), facts in groups.items():
        province_name = shop.replayed.value("dim_province_info", province_id, "name")
        distinct_counts = (
            len({line[index] for line in facts[trade_order_detail]} - {None})
            for index in (1, 2)
        )
        sums = (
            sum(fact[-2] or 0 for fact in facts[fact_fn])
            for fact_fn in order_id_indexes
        )
        yield day, province_id, province_name, *distinct_counts, *sums


def traffic_channel_summary(shop):
    groups, first_seen = defaultdict(list), {}
    for row in shop.records("topic_log"):
        if isinstance(log := parse(decode(row["value"])), dict):
            common = texts(log.get("common"))
            event_time = from_epoch(whole(texts(log).get("ts")), "milliseconds")
            if event_time and (device := common.get("mid")) is not None:
                groups[event_time.date(), common.get("channel") or ""].append(
                    (device, log)
                )
                first_seen[device] = min(
                    first_seen.get(device, event_time.date()), event_time.date()
                )
    for (day, channel), records in groups.items():
        devices, logs = zip(*records)
        field_values = (
            [log.get(name) for log in logs] for name in ("start", "page", "err")
        )
        counts = (
            sum(isinstance(value, dict) for value in values) for values in field_values
        )
        total_stay_ms = sum(
            whole(texts(log.get("page")).get("stay_ms"), 32) or 0 for log in logs
        )
        new_devices = {device for device in devices if first_seen[device] == day}
        yield day, channel, *counts, total_stay_ms, len(set(devices)), len(new_devices)


def _lines(shop):
    return shop.first_inserts("order_detail").values()


def _columns(change, *names):
    return [change and change.data.get(name) for name in names]


def _parse_quantity(line):
    return whole(line.data.get("sku_num"), 32)


def _calculate_line_amount(line):
    factors = _parse_quantity(line), parse_money(line.data.get("order_price"))
    return None if None in factors else factors[0] * factors[1]
