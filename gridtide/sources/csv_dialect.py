"""CSV dialect shared by inputs and exports: a header row, quotes escaped by doubling, and timestamps with a UTC offset."""

_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable on read, so keep them small.
WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": "2000000",
}

# Use a null sentinel that never occurs in the data, so empty fields read as null and quoted empty strings are preserved.
READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": "true",
    "nullValue": chr(0xFFFF),
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
