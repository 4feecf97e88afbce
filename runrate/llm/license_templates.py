"""Text templates matched by the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its label. `exact` templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = True


BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Common license names. These require an exact match because changing one word can name a different license.
LICENSE_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("apache-2.0", "Apache 2.0 License"),
    Template("artistic-2.0", "Artistic License 2.0"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD-style License"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-2-clause", "2-Clause BSD"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("bsd-3-clause", "3-Clause BSD"),
    Template("bsl-1.0", "Boost Software License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("cc0", "Creative Commons Zero"),
    Template("cddl", "Common Development and Distribution License"),
    Template("epl", "Eclipse Public License"),
    Template("eupl", "European Union Public Licence"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl", "GNU GPL"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "Lesser General Public License"),
    Template("lgpl", "Library General Public License"),
    Template("mit", "MIT License"),
    Template("mit", "MIT Licence"),
    Template("mpl", "Mozilla Public License"),
    Template("odbl", "Open Database License"),
    Template("ofl", "SIL Open Font License"),
    Template("ogl", "Open Government Licence"),
)

# Common identifiers of the SPDX license list. A suffix such as "-only" or "-or-later" may follow them.
SPDX_IDENTIFIERS = """
    0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3
    GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 ODbL-1.0 OFL-1.1 Unlicense Zlib
""".split()
SPDX_TAGS = tuple(
    Template(name.lower(), f"SPDX-License-Identifier: {name}")
    for name in SPDX_IDENTIFIERS
)

# Opening sentences of standard license notices.
LICENSE_NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        exact=False,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        exact=False,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        exact=False,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        exact=False,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        exact=False,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        exact=False,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        exact=False,
    ),
    Template(
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software",
        exact=False,
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + SPDX_TAGS + LICENSE_NOTICES
