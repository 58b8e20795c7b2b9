"""Stream directory listings page by page from stores that cannot safely be listed by name range.

A single task lists the whole directory, holding only one page in memory and yielding names as they arrive.
"""

from collections.abc import Callable, Iterator
from functools import partial

# Takes a directory location (with a trailing slash) and yields its names in any order. Directory names end in a slash.
NameStream = Callable[[str], Iterator[str]]


def azure_names(service: object, location: str) -> Iterator[str]:
    """List names in Azure Blob Storage or Data Lake Storage. Bind an account client to get a :data:`NameStream`."""
    container, _, prefix = location.partition("/")
    entries = service.get_container_client(container).walk_blobs(
        prefix, include=["metadata"], delimiter="/"
    )
    for entry in entries:
        name = entry.name.removeprefix(prefix)
        # An empty blob with this metadata is a directory marker and must not be treated as an empty file.
        is_marker = (
            not name.endswith("/")
            and (entry.metadata or {}).get("hdi_isfolder") == "true"
        )
        if name not in ("", "/") and not is_marker:
            yield name


def _create_azure_stream(authority: str) -> NameStream | None:
    """Create a name stream if the optional ``azure-storage-blob`` and ``azure-identity`` packages are installed."""
    try:
        from azure.identity import DefaultAzureCredential
        from azure.storage.blob import BlobServiceClient
    except ImportError:
        return None
    account_host = authority.rpartition("@")[2].replace(".dfs.", ".blob.", 1)
    return partial(
        azure_names,
        BlobServiceClient(f"https://{account_host}", DefaultAzureCredential()),
    )


# Name stream factories by URI scheme. Each takes the URI's authority.
STREAM_FACTORIES: dict[str, Callable[[str], NameStream | None]] = {
    "abfs": _create_azure_stream,
    "abfss": _create_azure_stream,
}
