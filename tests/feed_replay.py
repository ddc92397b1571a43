"""A plain-Python replay of the change feed, used as the brute-force check."""

FEED = ["first_name", "last_name", "email", "salary", "status", "dept_id", "manager_id", "age"]


def replay(snapshot, feed, order=("changed_at", "change_id")):
    """Apply feed dicts to snapshot dicts one by one; return (state, audit, rejected ids, archive)."""
    state = {r["emp_id"]: dict(r) for r in snapshot}
    seen, rows = set(), []
    for r in feed:
        if r["change_id"] not in seen:
            seen.add(r["change_id"])
            rows.append(r)
    rows.sort(key=lambda r: tuple(r[k] for k in order))
    audit, rejected, archive = [], [], []
    for r in rows:
        k, present = r["emp_id"], r["emp_id"] in state
        if r["op"] == "INSERT":
            if present:
                rejected.append(r["change_id"])
                continue
            row = {c: None for c in ("phone", "job_title", "country_id")}
            row.update({c: r[c] for c in FEED}, emp_id=k, hire_date=r["changed_at"].date(),
                       created_at=r["changed_at"])
            state[k] = row
            audit.append((r["change_id"], "INSERT", k, None, r["salary"], None, r["status"]))
        elif r["op"] == "UPDATE":
            if not present:
                rejected.append(r["change_id"])
                continue
            old = state[k]
            state[k] = {**old, **{c: r[c] for c in FEED}}
            sal = old["salary"] is not None and r["salary"] is not None and old["salary"] != r["salary"]
            st = (old["status"] is not None and r["status"] is not None
                  and old["status"].rstrip(" ").lower() != r["status"].rstrip(" ").lower())
            if sal or st:
                audit.append((r["change_id"], "UPDATE", k, old["salary"], r["salary"], old["status"], r["status"]))
        else:
            if not present:
                rejected.append(r["change_id"])
                continue
            old = state.pop(k)
            archive.append((r["change_id"], k))
            audit.append((r["change_id"], "DELETE", k, old["salary"], None, old["status"], None))
    return state, audit, rejected, archive
