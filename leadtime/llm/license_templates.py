"""The names and standard notices of common public licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. ``exact`` templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = False


# The four best-known license names.
CORE_NAMES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)

# Additional license names, plus "all rights reserved", which indicates that no license is granted.
OTHER_NAMES = (
    Template("agpl", "gnu affero general public license", exact=True),
    Template("lgpl", "gnu lesser general public license", exact=True),
    Template("gfdl", "gnu free documentation license", exact=True),
    Template("mpl", "mozilla public license", exact=True),
    Template("epl", "eclipse public license", exact=True),
    Template("bsd", "bsd license", exact=True),
    Template("isc", "isc license", exact=True),
    Template("cc-by", "creative commons attribution", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
    Template("cc-by-nc", "creative commons attribution noncommercial", exact=True),
    Template("cc-by-nd", "cc by nd", exact=True),
    Template("cc-by-nd", "creative commons attribution noderivatives", exact=True),
    Template("cc-by-sa", "cc by sa", exact=True),
    Template("cc-by-sa", "creative commons attribution sharealike", exact=True),
    Template("cc0", "cc0 1.0", exact=True),
    Template("all-rights-reserved", "all rights reserved", exact=True),
)

# Standard license headers: the grant paragraphs placed at the top of a licensed work.
NOTICES = (
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    *(
        Template(
            label,
            f"""This program is free software: you can redistribute it and/or modify it under the terms of the
            {name} as published by the Free Software Foundation, either version 3 of the License, or (at your
            option) any later version.""",
        )
        for label, name in (
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
            ("agpl", "GNU Affero General Public License"),
        )
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
    Template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions""",
    ),
)

TEMPLATES = CORE_NAMES + OTHER_NAMES + NOTICES
