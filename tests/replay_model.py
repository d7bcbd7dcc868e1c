"""A row-at-a-time model of all logged mapping edits together: one request after the other, on a dictionary of rows."""

from __future__ import annotations

from urllib.parse import unquote, unquote_plus

from tests.edit_model import ordered, path_id, query, target_error
from tests.import_model import DOMAIN_PREFIXES


def _invalid_create(body) -> bool:
    if body is None or not body["source"] or not body["domain"]:
        return True
    return body["domain"] not in DOMAIN_PREFIXES or bool(target_error(body["domain"], body["target"])) or body["status"] not in (None, "active", "inactive")


class Store:
    """The rows, batches and links while the log is replayed, with every change and outcome on the way."""

    def __init__(self, mappings, audit, batches, links, client="default"):
        self.rows = {m["id"]: dict(m) for m in mappings}
        self.entries = {a["id"]: a for a in audit}
        self.batches = {b["id"]: dict(b) for b in batches}
        self.links = {lk["id"]: dict(lk) for lk in links}
        self.client = client
        self.changes, self.outcomes = [], {}

    def write(self, r, i, reason, **fields):
        """Change row ``i``, or remove it if no field is given."""
        old = dict(self.rows[i]) if i in self.rows else None
        if fields:
            self.rows[i] = {**(old or {}), **fields}
        else:
            del self.rows[i]
            self.links = {k: lk for k, lk in self.links.items() if lk["mapping_id"] != i}
        self.changes.append((r["request_id"], i, reason, old, dict(self.rows[i]) if fields else None))

    def stamp(self, r):
        return {"updated_at": r["ts"], "updated_by": r["session_id"]}

    def gone(self, r):
        return {"deleted_at": r["ts"], "deleted_by": r["session_id"], "status": "inactive"}

    def live(self, own=True):
        return [i for i, x in self.rows.items() if x["deleted_at"] is None and (not own or x["client_id"] == self.client)]

    def replay(self, requests):
        writes = ordered(requests, "POST", "") + ordered(requests, "PUT", "") + ordered(requests, "DELETE", "")
        writes.sort(key=lambda r: (r["ts"], r["request_id"]))
        valid = [r["request_id"] for r in writes if r["method"] == "POST" and r["path"] == "/api/mappings" and not _invalid_create(r["body"])]
        named = [e["record_id"] for e in self.entries.values()] + list(self.rows)
        for r in writes:
            parts = r["path"].split("?")[0].split("/")
            if parts[:3] == ["", "api", "mappings"] and len(parts) > 3 and parts[3].isdigit():
                named.append(int(parts[3]))
            named += (r["body"] or {}).get("ids") or []
        ids = {q: max(named, default=0) + k for k, q in enumerate(valid, 1)}
        for r in writes:
            before = len(self.changes)
            done = self.apply(r, ids)
            if done:
                self.outcomes[r["request_id"]] = (*done, len(self.changes) - before)
        return self

    def apply(self, r, ids):
        """Apply one request; returns its kind and outcome, or None if it edits no mappings."""
        method, path, body = r["method"], r["path"].split("?")[0], r["body"] or {}
        parts = path.split("/")[2:]
        if method == "POST" and r["path"] == "/api/mappings":
            return "create", self.create(r, ids)
        if method == "PUT" and r["path"] == "/api/mappings/bulk":
            return "bulk_update", self.bulk(r, body)
        if parts[0] == "mappings" and len(parts) > 1 and parts[1].isdigit():
            return self.single(r, method, path_id(r), parts, body)
        if parts[:2] == ["audit", "rollback"]:
            return self.undo(r, path_id(r))
        if method == "DELETE" and parts[:2] == ["import", "batch"]:
            return self.drop_batch(r, path_id(r))
        if parts[0] == "sources" and method == "DELETE":
            return self.drop_source(r, parts[1])
        if parts[:2] == ["sources", "merge"] and method == "POST":
            return "merge_sources", self.merge(r, body)
        return None

    def create(self, r, ids):
        b = r["body"]
        if r["request_id"] not in ids:
            return "invalid"
        if any((self.rows[i]["source"], self.rows[i]["domain"]) == (b["source"], b["domain"]) for i in self.live()):
            return "conflict"
        i = ids[r["request_id"]]
        self.write(
            r, i, b["change_reason"], id=i, client_id=self.client, source=b["source"], target=b["target"] or None, domain=b["domain"],
            status="active" if b["status"] is None else b["status"], data_source="manual" if b["data_source"] is None else b["data_source"],
            created_at=r["ts"], created_by=r["session_id"], deleted_at=None, deleted_by=None, import_batch_id=None, **self.stamp(r),
        )
        return "applied"

    def bulk(self, r, b):
        wanted = [i for i in dict.fromkeys(b.get("ids") or []) if i in self.live()]
        if not b.get("ids") or any(target_error(self.rows[i]["domain"], b["target"]) for i in wanted):
            return "invalid"
        for i in wanted:
            self.write(r, i, b["change_reason"] or f"Bulk update of {len(b['ids'])} mappings", target=b["target"], **self.stamp(r))
        return "applied"

    def single(self, r, method, i, parts, b):
        reason = unquote_plus(query(r["path"], "changeReason") or "") or "User deletion"
        row = self.rows.get(i)
        own = row is not None and row["client_id"] == self.client
        live = own and row["deleted_at"] is None
        if method == "PUT":
            if live and target_error(row["domain"], b.get("target")):
                return "update", "invalid"
            if live:
                self.write(r, i, b.get("change_reason") or None, target=b.get("target"), **self.stamp(r))
            return "update", "applied" if live else "not_found"
        if method == "DELETE" and query(r["path"], "permanent") == "true":
            if own:
                self.write(r, i, reason)
            return "hard_delete", "applied" if own else "not_found"
        if method == "DELETE":
            if live:
                self.write(r, i, reason, **self.gone(r), **self.stamp(r))
            return "soft_delete", "applied" if live else "not_found"
        if parts[2:] != ["restore"]:
            return None
        if own and not live:
            self.write(r, i, "Restore deleted mapping", deleted_at=None, deleted_by=None, status="active", **self.stamp(r))
        return "restore", "applied" if own and not live else "not_found"

    def undo(self, r, number):
        e, reason = self.entries.get(number), f"Rollback to audit #{number}"
        if e is None:
            return "revert", "not_found"
        i, old = e["record_id"], e["old_values"] or {}
        if e["action"] == "DELETE" and e["table_name"] == "mappings":
            if i in self.rows:
                return "undo", "conflict"
            filled = {"client_id": old.get("client_id") or "default", "status": old.get("status") or "active", "data_source": old.get("data_source") or "manual"}
            kept = {c: old.get(c) for c in ("source", "target", "domain", "created_at", "created_by")}
            self.write(r, i, reason, id=i, **filled, **kept, **self.stamp(r), deleted_at=None, deleted_by=None, import_batch_id=None)
            return "undo", "applied"
        if e["action"] != "UPDATE" or e["table_name"] != "mappings":
            return "revert", "invalid"
        if i not in self.rows:
            return "revert", "not_found"
        self.write(r, i, reason, **{c: old.get(c) for c in ("source", "target", "domain", "status", "data_source")}, **self.stamp(r))
        return "revert", "applied"

    def drop_batch(self, r, number):
        batch, reason = self.batches.get(number), f"Rollback import batch {number}"
        if query(r["path"], "permanent") is not None:
            if batch is None:
                return "purge_batch", "not_found"
            for i in [i for i, x in self.rows.items() if x["import_batch_id"] == number]:
                self.write(r, i, reason)
            del self.batches[number]
            self.links = {k: lk for k, lk in self.links.items() if lk["import_batch_id"] != number}
            return "purge_batch", "applied"
        if batch is None or batch["deleted_at"] is not None:
            return "rollback_batch", "not_found"
        for i in self.live(own=False):
            if self.rows[i]["import_batch_id"] == number:
                self.write(r, i, reason, **self.gone(r))
        batch.update(status="rolled_back", deleted_at=r["ts"], deleted_by=r["session_id"])
        return "rollback_batch", "applied"

    def drop_source(self, r, segment):
        if segment == "sample":
            for i in list(self.rows):
                self.write(r, i, "Clear all data")
            return "clear", "applied"
        name = unquote(segment)
        if not name.startswith("import_"):
            return "delete_source", "invalid"
        for i in self.live(own=False):
            if self.rows[i]["data_source"] == name:
                self.write(r, i, f"Delete data source: {name}", **self.gone(r))
        return "delete_source", "applied"

    def merge(self, r, b):
        names, final = b.get("sources_to_merge") or [], b.get("new_source_name") or b.get("target_source")
        if len(names) < 2 or not final:
            return "invalid"
        for i in self.live(own=False):
            if self.rows[i]["data_source"] in names:
                self.write(r, i, "Merge sources: " + ", ".join(names), data_source=final, **self.stamp(r))
        return "applied"
