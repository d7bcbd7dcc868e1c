"""Row-at-a-time models of the logged edits, used as brute-force expectations in tests.

Each model replays the requests of one kind in (ts, request_id) order
against an in-memory copy of the mappings, one request at a time.
"""

from __future__ import annotations

import re
from urllib.parse import unquote, unquote_plus

from tests.import_model import DOMAIN_PREFIXES


def blank(v) -> bool:
    return v is None or v.strip() == ""


def target_error(domain, target):
    if blank(target):
        return None
    if domain not in DOMAIN_PREFIXES:
        return "Invalid domain"
    if not re.fullmatch(DOMAIN_PREFIXES[domain] + r"[0-9]{3}", target):
        return f"Invalid format for {domain}"
    return None


def ordered(requests, method, pattern):
    seen, out = set(), []
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if r["method"] == method and re.search(pattern, r["path"].split("?")[0]):
            out.append(r)
    return sorted(out, key=lambda r: (r["ts"], r["request_id"]))


def query(path, name):
    if "?" not in path:
        return None
    for pair in path.split("?", 1)[1].split("&"):
        if pair == name or pair.startswith(name + "="):
            return pair[len(name) + 1:]
    return None


def path_id(r):
    m = re.search(r"/([0-9]+)(/|$)", r["path"].split("?")[0])
    return int(m.group(1))


def model_create(requests, mappings, client="default"):
    live = {(m["source"], m["domain"]) for m in mappings if m["deleted_at"] is None and m["client_id"] == client}
    out = {}
    for r in ordered(requests, "POST", r"^/api/mappings$"):
        b = r["body"]
        status = (b or {}).get("status") or "active" if b and b.get("status") is not None else "active"
        if b is None or not b["source"] or not b["domain"]:
            out[r["request_id"]] = "invalid"
            continue
        bad_target = not blank(b["target"]) and (b["domain"] not in DOMAIN_PREFIXES or target_error(b["domain"], b["target"]))
        if bad_target or b["domain"] not in DOMAIN_PREFIXES or status not in ("active", "inactive"):
            out[r["request_id"]] = "invalid"
        elif (b["source"], b["domain"]) in live:
            out[r["request_id"]] = "conflict"
        else:
            out[r["request_id"]] = "created"
            live.add((b["source"], b["domain"]))
    return out


def model_update_targets(requests, mappings, client="default"):
    rows = {m["id"]: dict(m) for m in mappings}
    out = {}
    for r in ordered(requests, "PUT", r"^/api/mappings/[0-9]+$"):
        i = path_id(r)
        row = rows.get(i)
        sent = (r["body"] or {}).get("target")
        if row is None or row["deleted_at"] is not None or row["client_id"] != client:
            out[r["request_id"]] = ("not_found", None)
        elif target_error(row["domain"], sent):
            out[r["request_id"]] = ("invalid", None)
        else:
            out[r["request_id"]] = ("updated", sent)
            row["target"] = sent
    return out, rows


def model_bulk(requests, mappings, client="default"):
    rows = {m["id"]: dict(m) for m in mappings}
    out = {}
    for r in ordered(requests, "PUT", r"^/api/mappings/bulk$"):
        b = r["body"] or {}
        ids = b.get("ids")
        reason = b.get("change_reason") or f"Bulk update of {len(ids or [])} mappings"
        if not ids:
            out[r["request_id"]] = ("invalid", 0, reason)
            continue
        sel = {i for i in ids if i in rows and rows[i]["deleted_at"] is None and rows[i]["client_id"] == client}
        if any(target_error(rows[i]["domain"], b.get("target")) for i in sel):
            out[r["request_id"]] = ("invalid", 0, reason)
            continue
        for i in sel:
            rows[i]["target"] = b.get("target")
        out[r["request_id"]] = ("updated", len(sel), reason)
    return out, rows


def model_soft_delete(requests, mappings, client="default"):
    rows = {m["id"]: dict(m) for m in mappings}
    out = {}
    for r in ordered(requests, "DELETE", r"^/api/mappings/[0-9]+$"):
        if query(r["path"], "permanent") == "true":
            continue
        row = rows.get(path_id(r))
        if row and row["deleted_at"] is None and row["client_id"] == client:
            row["deleted_at"], row["status"] = r["ts"], "inactive"
            out[r["request_id"]] = "deleted"
        else:
            out[r["request_id"]] = "not_found"
    return out, rows


def model_restore(requests, mappings, client="default"):
    rows = {m["id"]: dict(m) for m in mappings}
    out = {}
    for r in ordered(requests, "POST", r"^/api/mappings/[0-9]+/restore$"):
        row = rows.get(path_id(r))
        if row and row["deleted_at"] is not None and row["client_id"] == client:
            row["deleted_at"], row["status"] = None, "active"
            out[r["request_id"]] = "restored"
        else:
            out[r["request_id"]] = "not_found"
    return out, rows


def model_hard_delete(requests, mappings, links, client="default"):
    rows = {m["id"]: dict(m) for m in mappings}
    links = list(links)
    out = {}
    for r in ordered(requests, "DELETE", r"^/api/mappings/[0-9]+$"):
        if query(r["path"], "permanent") != "true":
            continue
        i = path_id(r)
        row = rows.get(i)
        if row and row["client_id"] == client:
            n = sum(1 for lk in links if lk["mapping_id"] == i)
            links = [lk for lk in links if lk["mapping_id"] != i]
            del rows[i]
            out[r["request_id"]] = ("deleted", n)
        else:
            out[r["request_id"]] = ("not_found", 0)
    return out, rows


def model_delete_source(requests, mappings):
    rows = {m["id"]: dict(m) for m in mappings}
    out = {}
    for r in ordered(requests, "DELETE", r"^/api/sources/[^/]*$"):
        seg = r["path"].split("?")[0][len("/api/sources/"):]
        if seg == "sample":
            continue
        name = unquote(seg)
        if not name or name in ("all", "manual") or not name.startswith("import_"):
            out[r["request_id"]] = (name, "refused", 0)
            continue
        hit = [x for x in rows.values() if x["deleted_at"] is None and x["data_source"] == name]
        for x in hit:
            x["deleted_at"], x["status"] = r["ts"], "inactive"
        out[r["request_id"]] = (name, "deleted", len(hit))
    return out, rows


def model_merge(requests, mappings):
    rows = {m["id"]: dict(m) for m in mappings}
    relabels: dict[int, int] = {}
    for r in ordered(requests, "POST", r"^/api/sources/merge$"):
        b = r["body"] or {}
        names = b.get("sources_to_merge") or []
        final = b.get("new_source_name") or b.get("target_source")
        if len(names) < 2 or not final:
            continue
        for x in rows.values():
            if x["deleted_at"] is None and x["data_source"] in names:
                x["data_source"] = final
                relabels[x["id"]] = relabels.get(x["id"], 0) + 1
    return {i: (rows[i]["data_source"], n) for i, n in relabels.items()}


def model_revert(requests, audit, mappings):
    rows = {m["id"]: dict(m) for m in mappings}
    entries = {a["id"]: a for a in audit}
    out = {}
    for r in ordered(requests, "POST", r"^/api/audit/rollback/[0-9]+$"):
        e = entries.get(path_id(r))
        if e is not None and e["action"] == "DELETE":
            continue
        if e is None:
            out[r["request_id"]] = "not_found"
        elif e["action"] == "INSERT" or e["table_name"] != "mappings":
            out[r["request_id"]] = "invalid"
        elif e["record_id"] not in rows:
            out[r["request_id"]] = "not_found"
        else:
            for c in ("source", "target", "domain", "status", "data_source"):
                rows[e["record_id"]][c] = (e["old_values"] or {}).get(c)
            out[r["request_id"]] = "reverted"
    return out, rows


def model_undo(requests, audit, mappings):
    ids = {m["id"] for m in mappings}
    entries = {a["id"]: a for a in audit}
    out = {}
    for r in ordered(requests, "POST", r"^/api/audit/rollback/[0-9]+$"):
        e = entries.get(path_id(r))
        if e is None or e["action"] != "DELETE" or e["table_name"] != "mappings":
            continue
        if e["record_id"] in ids:
            out[r["request_id"]] = "conflict"
        else:
            ids.add(e["record_id"])
            out[r["request_id"]] = "restored"
    return out


def model_rollback_batches(requests, batches, mappings):
    rows = {m["id"]: dict(m) for m in mappings}
    live_batches = {b["id"] for b in batches if b["deleted_at"] is None}
    out = {}
    for r in ordered(requests, "DELETE", r"^/api/import/batch/[0-9]+$"):
        if query(r["path"], "permanent") is not None:
            continue
        i = path_id(r)
        if i not in live_batches:
            out[r["request_id"]] = ("not_found", 0)
            continue
        live_batches.discard(i)
        hit = [x for x in rows.values() if x["deleted_at"] is None and x["import_batch_id"] == i]
        for x in hit:
            x["deleted_at"], x["status"] = r["ts"], "inactive"
        out[r["request_id"]] = ("rolled_back", len(hit))
    return out, rows


def model_purge_batches(requests, batches, mappings, links):
    rows = {m["id"]: dict(m) for m in mappings}
    known = {b["id"] for b in batches}
    links = list(links)
    out = {}
    for r in ordered(requests, "DELETE", r"^/api/import/batch/[0-9]+$"):
        if query(r["path"], "permanent") is None:
            continue
        i = path_id(r)
        if i not in known:
            out[r["request_id"]] = ("not_found", 0, 0)
            continue
        known.discard(i)
        gone = {x["id"] for x in rows.values() if x["import_batch_id"] == i}
        for g in gone:
            del rows[g]
        before = len(links)
        links = [lk for lk in links if lk["import_batch_id"] != i and lk["mapping_id"] not in gone]
        out[r["request_id"]] = ("purged", len(gone), before - len(links))
    return out, rows


def decoded_reason(path):
    q = query(path, "changeReason")
    return None if q is None else unquote_plus(q)


def model_check_bulk(requests, mappings, client="default"):
    rows = {m["id"]: m for m in mappings}
    out = set()
    for r in ordered(requests, "PUT", r"^/api/mappings/bulk$"):
        b = r["body"] or {}
        ids = b.get("ids") or []
        domains = {rows[i]["domain"] for i in ids if i in rows and rows[i]["deleted_at"] is None and rows[i]["client_id"] == client}
        for d in domains:
            err = target_error(d, b.get("target"))
            out.add((r["request_id"], d, err is None, err))
    return out
