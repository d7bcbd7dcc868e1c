"""A row-at-a-time model of the CSV import, used as the brute-force expectation in tests.

It walks files in arrival order and records in order, keeping a dictionary
of live keys, exactly as a sequential importer would.
"""

from __future__ import annotations

import re

DOMAIN_PREFIXES = {"account": "ACC", "entity": "ENT", "product": "PROD", "department": "DEPT", "location": "LOC"}


def _bind(header: list[str], cells: list[str], name: str) -> str | None:
    if name not in header:
        return None
    return cells[header.index(name)].strip(" \t")


def _error(source, domain, target, status):
    if not source or not domain:
        return "Missing required fields (source or domain)"
    if domain not in DOMAIN_PREFIXES:
        return "Invalid domain"
    if target != "" and not re.fullmatch(DOMAIN_PREFIXES[domain] + r"[0-9]{3}", target):
        return f"Invalid format for {domain}"
    if status not in ("active", "inactive"):
        return "Invalid status"
    return None


def run_model(files: list[dict], records: list[dict], mappings: list[dict], client_id: str = "default") -> dict:
    """Return outcomes per (file_id, record_no), final state per key, links per (file_id, key) and counters."""
    stored: dict[tuple, dict] = {}
    for m in sorted(mappings, key=lambda r: r["id"]):
        if m["deleted_at"] is None and m["client_id"] == client_id:
            stored.setdefault((m["source"], m["domain"]), m)
    state = {k: ((v["target"] or None), v["status"]) for k, v in stored.items()}
    by_file: dict[int, dict[int, dict]] = {}
    for r in records:
        by_file.setdefault(r["file_id"], {})[r["record_no"]] = r
    outcomes, links, counters = {}, {}, {}
    provenance: dict[tuple, dict] = {}
    for f in sorted(files, key=lambda f: (f["received_at"], f["file_id"])):
        recs = [by_file.get(f["file_id"], {})[k] for k in sorted(by_file.get(f["file_id"], {}))]
        if any(len(r["cells"]) != len(f["header"]) for r in recs):
            continue
        cnt = {"created": 0, "updated": 0, "duplicate": 0, "error": 0, "total": 0}
        flinks: dict[tuple, str] = {}
        for r in recs:
            h, c = f["header"], r["cells"]
            source, domain = _bind(h, c, "source"), _bind(h, c, "domain")
            target = _bind(h, c, "target")
            status = _bind(h, c, "status")
            target = "" if target is None else target
            status = "active" if status is None else status
            err = _error(source, domain, target, status)
            key = (source, domain)
            if err:
                outcome = "error"
                if err.startswith("Invalid format for ") and key in state and key not in flinks:
                    flinks[key] = "skipped"
            else:
                value = (target or None, status)
                if key not in state:
                    outcome = "created"
                elif state[key] == value:
                    outcome = "duplicate"
                else:
                    outcome = "updated"
                state[key] = value
                flinks[key] = {"created": "created", "updated": "updated", "duplicate": "skipped"}[outcome]
                if outcome == "created":
                    provenance[key] = {"created_at": f["received_at"], "created_by": f["session_id"], "new": True}
                if outcome in ("created", "updated"):
                    p = provenance.setdefault(key, {"new": False})
                    p["updated_at"], p["updated_by"] = f["received_at"], f["session_id"]
                    p["file_id"] = f["file_id"]
            outcomes[(f["file_id"], r["record_no"])] = (outcome, err)
            cnt[outcome] += 1
            cnt["total"] += 1
        for key, action in flinks.items():
            links[(f["file_id"], key)] = action
        counters[f["file_id"]] = cnt
    return {"outcomes": outcomes, "state": state, "links": links, "counters": counters, "provenance": provenance}
