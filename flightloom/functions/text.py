"""String cleaning expressions for codes, names and file paths. Trimming removes spaces only."""


def normalised_code(value: str) -> str:
    """Trim and upper-case an airport, carrier or state code."""
    return f"upper(trim({value}))"


def null_if_blank(value: str) -> str:
    """Trim a string, returning null if the result is empty."""
    return f"nullif(trim({value}), '')"


def title_case(value: str) -> str:
    """Trim a string and title-case each space-separated word: 'A/B c' becomes 'A/b C'."""
    return f"initcap(trim({value}))"


def base_name(path: str) -> str:
    """Return the part of a path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def decode_uri(uri: str) -> str:
    """Percent-decode a file URI. Plus signs are preserved because they do not encode spaces in a path."""
    return f"url_decode(replace({uri}, '+', '%2B'))"
