"""Templates for common licenses and license notices, in the syntax parsed by ``licenses.compile_template``."""

# Short phrases that identify a license anywhere in a text.
BASE_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_GRANT_PREFIX = (
    "(licensed | released | distributed | published | available) under [the terms of]"
)

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of <subject:1-10> to deal in the
    <subject:1-2> without restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the <subject:1-2>, and to permit persons to whom the <subject:1-2>
    (is | are) furnished to do so, subject to the following conditions: The above copyright notice and this permission
    notice [including the next paragraph] shall be included in all copies or substantial portions of the <subject:1-2>.
    The <subject:1-2> (is | are) provided "as is", without warranty of any kind, express or implied, including but not
    limited to the warranties of merchantability, fitness for a particular purpose and (noninfringement |
    non-infringement). In no event shall <holder:1-16> be liable for any claim, damages or other liability, whether in
    an action of contract, tort or otherwise, arising from, out of or in connection with the <subject:1-2> or the use
    or other dealings in the (Software | Materials | <subject:1-1>).
"""
_ISC = """
    Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
    The software is provided "as is" and <holder:1-16> (disclaims | disclaim) all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall <holder:1-16> be liable
    for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use,
    data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
    connection with the use or performance of this software.
"""
_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: <bullet:0-1> Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. <bullet:0-1> Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    <bullet:0-1> Neither the (name | names) of <holder:1-12> nor the names of [its | their] contributors may be used
    to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
    This software is provided [by <holder:1-16>] "as is" and any (express | expressed) or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall <holder:1-16> be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages, including, but not limited to, procurement of substitute goods or services; loss of use,
    data, or profits; or business interruption, however caused and on any theory of liability, whether in contract,
    strict liability, or tort, including negligence or otherwise, arising in any way out of the use of this software,
    even if advised of the possibility of such damage.
"""
_GNU_VERSION = "[as published by the Free Software Foundation] [either] version"

# A label can have multiple templates, such as the full text, the standard header and a one-line notice.
TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_GRANT_PREFIX} [the | an] MIT (License | Licence)"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "apache-2",
        f"{_GRANT_PREFIX} [the] Apache [Software] [License | Licence] ([Version] 2.0 | v2.0)",
    ),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_TWO_CLAUSES + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    (
        "gpl-2",
        f"GNU (General Public License | GPL) ({_GNU_VERSION} 2 [of the License] | v2)",
    ),
    (
        "gpl-3",
        f"GNU (General Public License | GPL) ({_GNU_VERSION} 3 [of the License] | v3)",
    ),
    (
        "lgpl-2.1",
        f"GNU Lesser General Public License {_GNU_VERSION} 2.1 [of the License]",
    ),
    ("lgpl-3", f"GNU Lesser General Public License {_GNU_VERSION} 3 [of the License]"),
    ("agpl-3", f"GNU Affero General Public License {_GNU_VERSION} 3 [of the License]"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, (v. | version) 2.0"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc0", "CC0 1.0 Universal [Public Domain Dedication]"),
    (
        "cc-by",
        f"{_GRANT_PREFIX} [a | the] (CC BY | Creative Commons Attribution) (2 | 3 | 4).0 [International]",
    ),
    (
        "cc-by-sa",
        f"{_GRANT_PREFIX} [a | the] (CC BY-SA | Creative Commons Attribution (ShareAlike | Share Alike))",
    ),
    (
        "cc-by-nc",
        f"{_GRANT_PREFIX} [a | the] (CC BY-NC | Creative Commons Attribution (NonCommercial | Non Commercial))",
    ),
    ("all-rights-reserved", "[Copyright <holder:1-12>] All rights reserved"),
)
