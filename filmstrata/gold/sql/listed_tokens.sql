-- Every piece of the four lists of attributes, empty and repeated ones too.
SELECT id, attribute, name AS token FROM ({{listed_names}}) WHERE attribute <> 'cast_names'
