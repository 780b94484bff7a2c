SELECT unnest(['MLA', 'MLB', 'MLC', 'MCO', 'MLM', 'MLU', 'MEC', 'MPE']) AS site
