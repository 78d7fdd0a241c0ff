"""Templates for the license scan: the published names and standard notices of common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


# Names used to cite the most common licenses.
LICENSE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
    published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# Additional names and standard notices. Notices exclude the warranty disclaimer, which is shared across licenses and
# often omitted by authors.
LICENSE_NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("ofl", "SIL Open Font License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc-nd", "CC BY-NC-ND"),
    Template("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    Template("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivs"),
    Template("cc-by-nc-sa", "CC BY-NC-SA"),
    Template("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("gpl", _GNU_NOTICE.format("GNU General Public License")),
    Template("agpl", _GNU_NOTICE.format("GNU Affero General Public License")),
    Template("lgpl", _GNU_NOTICE.format("GNU Lesser General Public License")),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    Template(
        "ofl",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use,
        study, copy, merge, embed, modify, redistribute, and sell modified and unmodified copies of the Font Software,
        subject to the following conditions:""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
    Template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions: The origin of this software must
        not be misrepresented; you must not claim that you wrote the original software.""",
    ),
)
