"""Wording of licenses and license notices, with optional and replaceable regions marked.

``<<optional>>`` to ``<<end>>`` may be left out as a whole; ``<<any:N>>`` stands for
up to N words of any kind, and ``a|b`` for either word.  Case and punctuation
do not matter.  The folder ``license_texts`` has long licenses word for word.
"""

import re
from importlib.resources import files


TEMPLATES = {
    "all-rights-reserved": "<<optional>>copyright <<any:12>><<end>> all rights reserved",
    "apache-2.0-notice": "licenses this file to you under the apache license version 2 0",
    "apache-2.0": """licensed under the apache license <<optional>>version<<end>> 2 0
        <<optional>>the license you may not use this file except in compliance with the license
        you may obtain a copy of the license at http www apache org licenses license 2 0
        unless required by applicable law or agreed to in writing software distributed under the license
        is distributed on an as is basis without warranties or conditions of any kind either express or implied
        see the license for the specific language governing permissions and limitations under the license<<end>>""",
    "bsd": """redistribution and use in source and binary forms with or without modification
        are permitted provided that the following conditions are met <<any:1>>
        redistributions of source code must retain the above copyright notice
        this list of conditions and the following disclaimer <<any:1>>
        redistributions in binary form must reproduce the above copyright notice
        this list of conditions and the following disclaimer
        in the documentation and or other materials provided with the distribution
        <<optional>><<any:1>> all advertising materials mentioning features or use of this software
        must display the following acknowledgement|acknowledgment <<any:30>><<end>>
        <<optional>><<any:1>> neither the name|names <<any:25>> may be used to endorse or promote products
        derived from this software without specific prior written permission<<end>>
        <<optional>><<any:1>> the name|names <<any:25>> may not be used to endorse or promote products
        derived from this software without specific prior written permission<<end>>
        this software is provided by <<any:15>> as is and any express or implied warranties
        including but not limited to the implied warranties of merchantability and fitness for a particular purpose
        are disclaimed in no event shall <<any:15>> be liable for any direct indirect incidental special exemplary
        or consequential damages including but not limited to procurement of substitute goods or services
        loss of use data or profits or business interruption however caused and on any theory of liability
        whether in contract strict liability or tort including negligence or otherwise arising in any way
        out of the use of this software even if advised of the possibility of such damage""",
    "cc-by-4.0": """<<optional>>this work is<<end>> licensed under <<optional>>a<<end>>
        <<optional>>the<<end>> creative commons attribution 4 0 international <<optional>>license<<end>>""",
    "cc-by-nc-4.0": "<<optional>>this work is<<end>> licensed under cc by nc 4 0",
    "gpl-2.0": """<<optional>>this <<any:3>> is<<end>> licensed under <<optional>>the<<end>> <<optional>>terms of the<<end>>
        gnu general public license version 2""",
    "gpl-3.0": """<<optional>>this <<any:3>> is<<end>> licensed under <<optional>>the<<end>> <<optional>>terms of the<<end>>
        gnu general public license version 3""",
    "isc": """permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose
        with or without fee is hereby granted provided that the above copyright notice and this permission notice
        appear in all copies the software is provided as is and <<any:15>> disclaims|disclaim all warranties
        with regard to this software including all implied warranties of merchantability and fitness
        in no event shall <<any:15>> be liable for any special direct indirect or consequential damages
        or any damages whatsoever resulting from loss of use data or profits whether in an action of contract
        negligence or other tortious action arising out of or in connection with the use or performance
        of this software""",
    "mit-notice": """<<optional>>released<<end>> <<optional>>licensed<<end>> under the
        <<optional>>terms of the<<end>> mit license""",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files the software to deal in the software without restriction
        including without limitation the rights to use copy modify merge publish distribute sublicense and or sell
        copies of the software and to permit persons to whom the software is furnished to do so
        subject to the following conditions the above copyright notice and this permission notice
        <<optional>>including the next paragraph<<end>> shall be included in all copies or substantial portions
        of the software the software is provided as is without warranty of any kind express or implied
        including but not limited to the warranties of merchantability fitness for a particular purpose
        and noninfringement|non <<optional>>infringement<<end>> in no event shall <<any:15>> be liable
        for any claim damages or other liability whether in an action of contract tort or otherwise
        arising from out of or in connection with the software or the use or other dealings in the software""",
    "mpl-1.1-notice": "subject to the mozilla public license version 1 1",
    "mpl-2.0-notice": "subject to the terms of the mozilla public license v|version 2 0",
}

#: Notices at the head of source files, by license: its name and version.
GNU_NOTICES = {
    "agpl-3.0": ("affero general", "3"),
    "gpl-2.0": ("general", "2"),
    "gpl-3.0": ("general", "3"),
    "lgpl-2.0": ("library|lesser general", "2"),
    "lgpl-2.1": ("lesser general", "2 1"),
    "lgpl-3.0": ("lesser general", "3"),
}
for _label, (_name, _version) in GNU_NOTICES.items():
    _terms = f"under the terms of the gnu {_name} public license"
    TEMPLATES[f"{_label}-notice"] = f"""{_terms} as published by the free software foundation
        <<optional>>either<<end>> version {_version} <<optional>>0<<end>> of the license
        <<optional>>or at your option any later version<<end>>"""
    TEMPLATES[f"{_label}-only-notice"] = f"""{_terms} version {_version} <<optional>>0<<end>> <<optional>>only<<end>>
        as published by the free software foundation"""

#: Long licenses, by label: file, and the words with which the part that may not change begins and ends.
FULL_TEXTS = {
    "apache-2.0-text": ("Apache-2.0", "1 definitions license shall mean", "any such warranty or additional liability"),
    "cc0-1.0-text": ("CC0-1.0", "the laws of most jurisdictions", "this cc0 or use of the work"),
    "gpl-2.0-text": ("GPL-2", "the licenses for most software", "possibility of such damages"),
    "gpl-3.0-text": ("GPL-3", "the gnu general public license is a free", "in return for a fee"),
    "lgpl-2.1-text": ("LGPL-2.1", "the licenses for most software", "possibility of such damages"),
    "lgpl-3.0-text": ("LGPL-3", "this version of the gnu lesser general", "that version for the library"),
    "mpl-2.0-text": ("MPL-2.0", "1 definitions", "must be attached"),
}
#: Wording in which published copies of the long licenses differ.
VARIANTS = {"covered by the gnu lesser general": "covered by the gnu lesser|library general"}


def _full_text(name: str, first: str, last: str) -> str:
    text = files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")
    text = " ".join(re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
    text = text[text.index(first) : text.rindex(last) + len(last)]
    for wording, template in VARIANTS.items():
        text = text.replace(wording, template)
    return text


TEMPLATES |= {label: _full_text(*part) for label, part in FULL_TEXTS.items()}

#: Phrases that name a license wherever they stand, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
