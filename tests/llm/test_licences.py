"""Every licence is told from its relatives."""

import pytest

from logbeam.llm.licence_templates import TEMPLATES
from logbeam.llm.licences import Templates

NOTICE = """{0} is free software{3} you can redistribute it and/or modify
it under the terms of the GNU {1} as published by
the Free Software Foundation, either version {2} of the License, or
(at your option) any later version."""


@pytest.fixture(scope="module")
def scan():
    return Templates(TEMPLATES).scan


@pytest.mark.parametrize("name, notice", [
    ("GPL-2.0", NOTICE.format("This program", "General Public License", "2", ";")),
    ("GPL-3.0", NOTICE.format("This program", "General Public License", "3", ":")),
    ("AGPL-3.0", NOTICE.format("This program", "Affero General Public License", "3", ":")),
    ("LGPL-2.1", NOTICE.format("This library", "Lesser General Public License", "2.1", ";")),
    ("LGPL-3.0", NOTICE.format("This program", "Lesser General Public License", "3", ":")),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("Apache-1.1", "It is licensed under the Apache License, Version 1.1."),
    ("GPL", "It is released under the GNU General Public License."),
])
def test_relatives_keep_their_names(scan, name, notice):
    assert [found[0] for found in scan(f"Some prose first.\n{notice}\nAnd more prose.")] == [name]


@pytest.mark.parametrize("name", TEMPLATES)
def test_each_template_is_found_as_its_own_licence(scan, name):
    for text in TEMPLATES[name]:
        assert scan(text)[0][:2] == (name, 1.0)
