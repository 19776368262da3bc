"""Templates for license detection: standard public notices and short license statements."""

# SPDX identifiers mapped to the names commonly used for each license.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, Version 2.0",
    ],
}

# Creative Commons license codes mapped to the conditions they abbreviate.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_GNU_NOTICE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License"
)

# Grant clauses of the standard notices. Their disclaimers do not distinguish between licenses.
LICENSE_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE_TEMPLATE.format("Affero General", 3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": (
        f"{_BSD_NOTICE} 3. Neither the name of the copyright holder nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior "
        "written permission."
    ),
    "GPL-2.0": _GNU_NOTICE_TEMPLATE.format("General", 2),
    "GPL-3.0": _GNU_NOTICE_TEMPLATE.format("General", 3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-2.0": _GNU_NOTICE_TEMPLATE.format("Library General", 2),
    "LGPL-2.1": _GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_NOTICE_TEMPLATE.format("Lesser General", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Title lines of full license texts, which do not always include their own notice.
LICENSE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
}


def get_standard_templates() -> list[tuple[str, str]]:
    """Return all built-in templates as (license, text) pairs."""
    names = dict(LICENSE_NAMES)
    templates = [*LICENSE_NOTICES.items(), *LICENSE_TITLES.items()]
    for code, conditions in CREATIVE_COMMONS.items():
        full_names = (
            f"{article} Creative Commons {conditions} 4.0" for article in ("a", "the")
        )
        names[f"CC-{code}-4.0"] = [f"CC {code} 4.0", *full_names]
    for spdx_id, aliases in names.items():
        templates.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates.append((spdx_id, f"under the terms of {aliases[0]}"))
        templates += [(spdx_id, f"under {alias}") for alias in aliases]
    return templates
