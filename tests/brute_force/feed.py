"""Expected final output of each streaming job, given all deduplicated changes in event-time order."""

from datetime import timedelta
from hashlib import sha256

from tests.brute_force.tables import group_by, compute_yield_stats


def _filter_puts(changes):
    return [event for event in changes if event.op == "put"]


def _size_bytes(event):
    return len((event.text or "").encode())


def predictions(changes):
    return [
        (
            e.event_id,
            e.path,
            e.event_ts,
            e.stage,
            None if e.stage else e.formula_sum,
            e.prediction,
        )
        for e in _filter_puts(changes)
    ]


def inference_queue(changes):
    """Return the expected queue rows. The path is omitted, as it may come from any put with the same text."""
    return {
        (
            sha256(e.text.encode()).hexdigest(),
            e.formula_sum,
            len(e.atoms),
            e.has_warning,
        )
        for e in _filter_puts(changes)
        if e.valid
    }


def top_candidates(changes):
    latest_scored = [
        e for e in _filter_puts({e.path: e for e in changes}.values()) if not e.stage
    ]
    latest_scored.sort(key=lambda e: (-round(e.prediction, 9), e.path))
    return [
        (source, rank, e.path, e.formula_sum, e.prediction)
        for source, candidates in group_by(latest_scored, lambda e: e.source).items()
        for rank, e in enumerate(candidates[:10], start=1)
    ]


def error_monitor(changes):
    def get_window_key(event):
        return event.source, event.event_ts.replace(minute=0, second=0, microsecond=0)

    return [
        (*key, *compute_yield_stats(events))
        for key, events in group_by(_filter_puts(changes), get_window_key).items()
    ]


def file_catalog(changes):
    rows = []
    for path, history in group_by(changes, lambda e: e.path).items():
        latest = history[-1]
        deleted = history[-1].op == "delete"
        size_bytes = None if deleted else _size_bytes(latest)
        rows.append(
            (
                path,
                latest.event_id,
                latest.event_ts,
                deleted,
                size_bytes,
                history[0].event_ts,
            )
        )
    return rows


def run_sessions(changes):
    sessions = []
    for run_id, events in group_by(_filter_puts(changes), lambda e: e.run_id).items():
        for previous, event in (
            zip([None, *events], events) if run_id is not None else ()
        ):
            if not previous or event.event_ts - previous.event_ts > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(event)
    return [
        (s[0].run_id, s[0].event_ts, s[-1].event_ts, len(s), sizes.count(0), sum(sizes))
        for s in sessions
        if (sizes := list(map(_size_bytes, s)))
    ]


def repair_times(changes):
    rows = []
    for path, history in group_by(_filter_puts(changes), lambda e: e.path).items():
        for i, event in enumerate(history):
            delays = [
                (e.event_id, e.event_ts - event.event_ts)
                for e in history[i:]
                if e.valid
            ]
            repairs = [
                (event_id, int(delay.total_seconds()))
                for event_id, delay in delays
                if delay <= timedelta(1)
            ]
            if not event.valid:
                rows.append(
                    (event.event_id, path, event.event_ts, *[*repairs, (None, None)][0])
                )
    return rows
