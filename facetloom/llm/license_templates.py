"""Text templates matched by the license scan."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and a text that identifies that license."""

    label: str
    text: str


# The shortest phrases that unambiguously identify a license.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Names of common licenses, and the opening words of their standard notices.
NOTICES = (
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International License"),
    Template("cc-by", "CC BY 4.0"),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    Template(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    Template("cc-by-nd", "CC BY-ND"),
    Template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"
    ),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
