"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A template that assigns `label` when at least `least_share` of its words align. 1 requires an exact match."""

    label: str
    text: str
    least_share: float = 1.0


# License names.
COMMON_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("bsd", "BSD License"),
    Template("epl", "Eclipse Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)


def _gnu_notice(name: str, subject: str = "program") -> str:
    return (
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version."
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# License grant clauses as officially published. Real-world copies vary, so these use fuzzy matching.
_NOTICES = {
    "agpl": _gnu_notice("GNU Affero General Public License"),
    "gpl": _gnu_notice("GNU General Public License"),
    "lgpl": _gnu_notice("GNU Lesser General Public License", "library"),
    "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors "
    "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
    "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
    "binary, for any purpose, commercial or non-commercial, and by any means.",
}

LICENSE_TEMPLATES = (
    *COMMON_NAMES,
    *OTHER_NAMES,
    *(Template(label, text, 0.6) for label, text in _NOTICES.items()),
)
