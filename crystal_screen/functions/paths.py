"""SQL expressions for relative file paths, which are the only record of a structure's provenance."""


def normalize_separators(path: str) -> str:
    return rf"replace({path}, '\\', '/')"


def extract_source(path: str) -> str:
    """Extract the first path segment, which names the generator that wrote the file. Accepts either separator."""
    return f"substring_index({normalize_separators(path)}, '/', 1)"


def extract_file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def extract_folder(path: str) -> str:
    """Extract the parent directory, or an empty string if the path has no slash."""
    return (
        f"substring({path}, 1, length({path}) - length({extract_file_name(path)}) - 1)"
    )


SOURCE = f"{extract_source('path')} AS source"
