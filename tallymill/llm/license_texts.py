"""Default phrases and templates for license scanning."""

# Maps phrases that explicitly name a license to its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Distinctive sentences from common public licenses and their notices, keyed by label.
TEMPLATES = {
    "agpl": (
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ),
    "boost": ("Distributed under the Boost Software License, Version 1.0",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "cc-by": (
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "epl": (
        "the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    "gfdl": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    "gpl": (
        "licensed under the GNU General Public License",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely",
    ),
}
