"""List a very large object store directory in parallel by splitting it into name ranges.

These stores list in lexicographic order from any start key, but do not report the number or distribution
of keys. Each task therefore lists a limited number of names and uses them to estimate split points for the rest.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from os.path import commonprefix

# Takes a directory location (with a trailing slash) and a name, and yields the names that sort after it.
# Directory names end in a slash.
Pager = Callable[[str, str], Iterator[str]]

SPLITS_PER_POSITION = 16


def s3_names(client: object, location: str, after: str) -> Iterator[str]:
    """List names in an S3-compatible store. Bind ``client`` to get a :data:`Pager`."""
    bucket, _, prefix = location.partition("/")
    request = {
        "Bucket": bucket,
        "Prefix": prefix,
        "Delimiter": "/",
        "StartAfter": prefix + after,
    }
    while True:
        page = client.list_objects_v2(**request)
        files = [entry["Key"] for entry in page.get("Contents", ())]
        folders = [entry["Prefix"] for entry in page.get("CommonPrefixes", ())]
        yield from _names_after(files + folders, prefix, after)
        if not page["IsTruncated"]:
            return
        request["ContinuationToken"] = page["NextContinuationToken"]


def _create_s3_pager() -> Pager | None:
    """Create an S3 pager if the optional ``boto3`` package is installed. PyArrow cannot paginate listings."""
    try:
        import boto3
    except ImportError:
        return None
    return partial(s3_names, boto3.client("s3"))


def gcs_names(client: object, location: str, after: str) -> Iterator[str]:
    """List names in Google Cloud Storage. Bind ``client`` to get a :data:`Pager`."""
    bucket, _, prefix = location.partition("/")
    for page in client.list_blobs(
        bucket, prefix=prefix, delimiter="/", start_offset=prefix + after
    ).pages:
        yield from _names_after(
            [*(blob.name for blob in page), *page.prefixes], prefix, after
        )


def _create_gcs_pager() -> Pager | None:
    """Create a GCS pager if the optional ``google-cloud-storage`` package is installed."""
    try:
        from google.cloud import storage
    except ImportError:
        return None
    return partial(gcs_names, storage.Client())


def _names_after(keys: list[str], prefix: str, after: str) -> list[str]:
    """Return a page's sorted names greater than ``after``, excluding markers for the directory itself."""
    names = (key.removeprefix(prefix) for key in keys)
    return sorted(name for name in names if name > after and name != "/")


# Pager factories by URI scheme. To support another store, register it before starting a job.
PAGER_FACTORIES: dict[str, Callable[[], Pager | None]] = {
    "s3": _create_s3_pager,
    "gs": _create_gcs_pager,
}


def split_remaining_range(
    listed_names: Sequence[str], until: str | None
) -> list[tuple[str, str | None]]:
    """Split the key space after ``listed_names`` and up to ``until`` into ``(after, until]`` ranges.

    Split points vary the last listed name at each position within and just after the names' common prefix.
    This gives ranges about as large as the one just listed, then ten times as large, and so on. These are split
    recursively, so a directory of n names takes about log n rounds. An empty range costs one request.
    """
    first, last = listed_names[0], listed_names[-1]
    prefix_length = len(commonprefix([first, last]))
    alphabet = sorted(
        set().union(*(name[prefix_length:] for name in listed_names)) - {"/"}
    )
    alphabet = alphabet[:: max(-(-len(alphabet) // SPLITS_PER_POSITION), 1)]
    split_points = {
        last[:position] + char
        for position in range(prefix_length + 1)
        for char in alphabet
    }
    in_range = (
        point
        for point in split_points
        if "/" not in point and last < point and (until is None or point < until)
    )
    return list(pairwise([last, *sorted(in_range), until]))
