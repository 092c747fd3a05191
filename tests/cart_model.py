"""A step-by-step model of one till's cart, click after click, for checking the replay."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

ACTIONS = {"add", "remove", "clear", "checkout"}
CENTS = Decimal("0.01")


def r(q: Decimal) -> Decimal:
    return q.quantize(CENTS, rounding=ROUND_HALF_UP)


def reason(action, product, quantity):
    norm = (action or "").strip().lower()
    if norm not in ACTIONS:
        return None, "action_unknown"
    if norm != "add":
        return norm, None
    if product is None:
        return norm, "product_missing"
    status = product["status"]
    if status is None or status.strip().lower() != "available":
        return norm, "product_unavailable"
    if quantity is None:
        return norm, "quantity_missing"
    sweet = product["category"] == "Sweet"
    if quantity <= 0 or quantity > Decimal("999.99") or (sweet and quantity < Decimal("0.1")):
        return norm, "quantity_range"
    if not sweet and quantity != quantity.to_integral_value():
        return norm, "quantity_not_whole"
    return norm, None


def replay(events, products):
    """events: dicts with cart_id, seq, action, product_id, quantity (copies allowed);
    products: {product_id: dict(status, category, price_per_unit, name)}.
    Returns (sales, open_lines): sales maps (cart_id, checkout_seq) to its lines
    [(line_no, product_id, quantity, price, line_total)], open_lines maps cart_id to its lines."""
    unique = {(e["cart_id"], e["seq"]): e for e in events}
    carts = {}
    for key in sorted(unique):
        carts.setdefault(key[0], []).append(unique[key])
    sales, open_lines = {}, {}
    for cart_id, clicks in carts.items():
        lines = {}
        for e in clicks:
            product = products.get(e["product_id"]) if e["product_id"] is not None else None
            norm, why = reason(e["action"], product, e["quantity"])
            if why is not None:
                continue
            if norm == "add":
                price = product["price_per_unit"] if product["price_per_unit"] is not None else Decimal("0.00")
                q = e["quantity"]
                if e["product_id"] in lines:
                    line = lines[e["product_id"]]
                    line["qty"] += r(q)
                    line["last"] = q
                else:
                    lines[e["product_id"]] = {"qty": r(q), "last": q, "price": price}
            elif norm == "remove":
                lines.pop(e["product_id"], None)
            elif norm == "clear":
                lines = {}
            elif norm == "checkout":
                if lines:
                    sales[(cart_id, e["seq"])] = _rows(lines)
                lines = {}
        if lines:
            open_lines[cart_id] = _rows(lines)
    return sales, open_lines


def outcomes(events, products):
    """Per cart: [sales, empty_checkouts, abandoned_carts, empty_clears, abandoned_value, open_lines]."""
    unique = {(e["cart_id"], e["seq"]): e for e in events}
    result = {}
    for key in sorted(unique):
        e = unique[key]
        state = result.setdefault(e["cart_id"], {"counts": [0, 0, 0, 0, Decimal("0.00"), 0], "lines": {}})
        product = products.get(e["product_id"]) if e["product_id"] is not None else None
        norm, why = reason(e["action"], product, e["quantity"])
        if why is not None:
            continue
        lines, counts = state["lines"], state["counts"]
        if norm == "add":
            price = product["price_per_unit"] if product["price_per_unit"] is not None else Decimal("0.00")
            if e["product_id"] in lines:
                lines[e["product_id"]]["qty"] += r(e["quantity"])
                lines[e["product_id"]]["last"] = e["quantity"]
            else:
                lines[e["product_id"]] = {"qty": r(e["quantity"]), "last": e["quantity"], "price": price}
        elif norm == "remove":
            lines.pop(e["product_id"], None)
        else:
            if norm == "checkout":
                counts[0 if lines else 1] += 1
            else:
                counts[2 if lines else 3] += 1
                counts[4] += sum(total for *_, total in _rows(lines))
            state["lines"] = {}
    for state in result.values():
        state["counts"][5] = len(state["lines"])
    return {cart_id: state["counts"] for cart_id, state in result.items()}


def _rows(lines):
    out = []
    for n, (pid, line) in enumerate(lines.items(), start=1):
        total = r((line["qty"] - r(line["last"]) + line["last"]) * line["price"])
        out.append((n, pid, line["qty"], line["price"], total))
    return out
