"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text to search for and the label assigned to matching documents."""

    label: str
    text: str


# The names of the four most common licenses.
BASE_TEMPLATES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

# The names of additional licenses and restrictions.
NAME_TEMPLATES = (
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("gfdl", "gnu free documentation license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("bsd", "bsd license"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1.0"),
    Template("all-rights-reserved", "all rights reserved"),
)

# Grant clauses that are often copied without the license name.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including"
        " commercial applications, and to alter it and redistribute it freely",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = BASE_TEMPLATES + NAME_TEMPLATES + NOTICE_TEMPLATES
