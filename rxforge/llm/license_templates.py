"""License notice templates and hard negatives for training the license classifier."""

# License grant phrases, with a placeholder for the license name.
GRANT_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "Available under the {}",
    "Published under a {}",
    "This work is licensed under a {}",
    "Distributed under the terms of the {}",
)

# License names and aliases by family.
NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache": ("Apache License", "Apache Software License", "Apache 2.0"),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License"),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "public-domain": ("CC0", "Unlicense"),
}

# SPDX identifiers by family.
IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Opening text of each family's standard notices.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the {NAMES[family][0]} as published by the Free Software Foundation",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
}

# Text that can be prepended or appended to a notice without changing its label.
AUGMENTATION_AFFIXES = (
    "Version 2.0",
    "version 3",
    "4.0 International License",
    "Copyright",
    "This work is",
)

# Synthetic sentences that share vocabulary with notices but do not declare a license.
HARD_NEGATIVES = (
    "She studied physics at MIT",
    "You need a license to drive this vehicle",
    "The clinic is licensed under state law",
    "The suspect was released under the terms of a plea deal",
    "The album was published under a different name",
    "Grants are available under the new program",
    "The Apache web server reads this file",
    "The museum is open to the general public free of charge",
    "All seats are reserved, and all human rights apply",
    "The House of Commons praised the creative work",
    "The GNU project and BSD began in the last century",
    "Permission to land was granted by the tower",
    "Compare the GPL with the MIT License before you choose",
)


def build_standard_templates() -> dict[str, list[str]]:
    """Return the grant phrases, SPDX tags and standard notices for each license family."""
    return {
        family: [
            *(
                grant.format(name)
                for name in NAMES.get(family, ())
                for grant in GRANT_TEMPLATES
            ),
            *(
                f"SPDX-License-Identifier: {name}"
                for name in IDENTIFIERS.get(family, ())
            ),
            *NOTICES.get(family, ()),
        ]
        for family in NAMES | NOTICES
    }
